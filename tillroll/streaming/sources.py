"""Streaming sources: landings arriving as files in day folders.

Both streams read Parquet files from a landing folder laid out by day
(``ingestion_dt=YYYY-MM-DD/...``). The file source takes files oldest first, so
landings are processed in the order they arrived; ``files_per_batch`` bounds a
micro-batch. Progress is kept in each query's checkpoint, so a restarted query
continues after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import LANDED_TEXT_SCHEMA, RAW_LINE_SCHEMA


def raw_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Raw invoice lines (typed, with their landing day) as they land."""
    return (
        spark.readStream.schema(RAW_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", path)
        .parquet(path)
    )


def landed_text_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Landed CSV text lines (one row per physical line) as files land."""
    return (
        spark.readStream.schema(LANDED_TEXT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", path)
        .parquet(path)
    )

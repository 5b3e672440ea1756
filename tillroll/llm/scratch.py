"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.catalog import checkpoint_root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll_llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: cuts lineage and survives lost executors."""
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` written below the checkpoint folder in buckets of ``key``, and read back.

    Rows of one bucket are read by one task, so grouping or joining by ``key`` leaves them
    where they are and only moves the other side. The table's name serves to read the
    buckets and is given up at once; its files stay.
    """
    spark = df.sparkSession
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{checkpoint_root(spark)}/tillroll_llm/{table}"
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows

"""Queries over the landed CSV extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import landed
from tillroll.operators.staging import lines_landed_until
from tillroll.sources.catalog import Warehouse
from tillroll.sources.landing import land_files, read_landing
from tillroll.sources.tables import RAW_LINE_COLUMNS, landed_text


def load_landed_text(wh: Warehouse, text: DataFrame) -> DataFrame:
    """Replace the raw table by the typed lines of ``text`` and the quarantine table by the rest.

    Each line is parsed once: a single write splits the outcome into both tables.
    """
    tables = wh.replace_tables_by(
        landed.split_outcomes(text),
        "outcome",
        {"typed": "raw_online_retail", "quarantine": "landed_quarantine"},
        {"typed": RAW_LINE_COLUMNS, "quarantine": landed.QUARANTINE_COLUMNS},
    )
    return tables["typed"]


def load_raw_csv(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Typed raw lines of the files landed up to ``run_date`` (all files by default).

    Headers are skipped and bad lines set aside.
    """
    return load_landed_text(Warehouse(spark), lines_landed_until(landed_text(spark, root), run_date))


def quarantine_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line that cannot become a typed raw line, with the first reason."""
    return Warehouse(spark).replace_table(
        landed.quarantine_landed_records(landed_text(spark, root)), "landed_quarantine"
    )


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, valid data lines, quarantined lines, header check."""
    return landed.landed_file_inventory(landed_text(spark, root))


def land_partition(spark: SparkSession, root: str) -> DataFrame:
    """Land every extract file into its day's partition of the landing area; read it back.

    One distributed write lands all files; each day's partition is replaced by the
    new landing, and the rows read back are those of the days just landed.
    """
    text = landed_text(spark, root)
    landing_root = f"{Warehouse(spark).root}/landing"
    land_files(text, landing_root)
    days = [r["ingestion_dt"] for r in text.select("ingestion_dt").distinct().collect()]
    return read_landing(spark, landing_root, days).select("ingestion_dt", "line_no", "record")

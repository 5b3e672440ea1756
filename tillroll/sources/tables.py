"""Readers for the landed tables, with their column contracts.

Every reader takes the folder holding the tables; nothing here names a location.
Reads are lazy Parquet scans, so Catalyst prunes columns and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw invoice lines as typed by the CSV load, plus the landing day.
RAW_LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_time",
    "price",
    "customer_no",
    "country",
    "ingestion_dt",
]
RAW_LINE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, "
    "invoice_time timestamp_ntz, price double, customer_no double, country string, "
    "ingestion_dt date"
)
# The eight source fields of a raw line, without its landing day.
RAW_CONTENT_COLUMNS = RAW_LINE_COLUMNS[:-1]

LANDED_TEXT_SCHEMA = "file_name string, line_no bigint, ingestion_dt date, record string"
SNAPSHOT_REQUEST_SCHEMA = "snapshot_id bigint, snapshot_date date, lookback_months int, active_days int"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw invoice lines: the union of all daily landings, one row per landed line."""
    return read_table(spark, root, "invoice_lines").select(*RAW_LINE_COLUMNS)


def landed_text(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV files not yet loaded, one row per physical text line."""
    return read_table(spark, root, "landed_text").select("file_name", "line_no", "ingestion_dt", "record")


def all_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landed text lines together with those of extracts that landed again."""
    again = read_table(spark, root, "relanded_text")
    first = landed_text(spark, root)
    return first.unionByName(again.select(first.columns))


def snapshot_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requested feature snapshots: date, recent window in months, label window in days."""
    return read_table(spark, root, "snapshot_dates").selectExpr(
        "cast(snapshot_id as bigint) snapshot_id",
        "cast(snapshot_date as date) snapshot_date",
        "cast(lookback_months as int) lookback_months",
        "cast(active_days as int) active_days",
    )

"""Staging: keep valid sale lines of the raw extract and type them.

The keep rule reads raw columns only, so Catalyst pushes it into the Parquet scan;
all typing happens in one projection after the filter, inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import customer_number_to_id
from tillroll.functions.money import money_times_count, to_money
from tillroll.functions.text import clean_text

STAGED_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "line_amount",
    "invoice_ts",
    "invoice_date",
    "customer_id",
    "country",
    "load_ts",
]


def quantity_ok() -> Column:
    return F.col("quantity") > 0


def price_ok() -> Column:
    # NaN compares greater than every number in Spark, so it must be excluded explicitly.
    return (F.col("price") > 0) & ~F.isnan(F.col("price"))


def time_ok() -> Column:
    return F.col("invoice_time").isNotNull()


def customer_ok() -> Column:
    return F.col("customer_no").isNotNull()


def keep_filter(require_time: bool = True) -> Column:
    """The staging rule as a filter: plain comparisons and NULL tests, which Catalyst
    pushes into the Parquet scan (a NULL outcome drops the row, as a filter does)."""
    rule = quantity_ok() & price_ok() & customer_ok()
    if require_time:
        rule = rule & time_ok()
    return rule


def keep_rule(require_time: bool = True) -> Column:
    """True exactly for the raw lines staging keeps, false otherwise; never NULL."""
    return F.coalesce(keep_filter(require_time), F.lit(False))


def return_filter() -> Column:
    """Cancellation lines: a ``C`` invoice taking units back at a positive price, with
    an invoice time and a customer number (the staging rule with the sign reversed).
    Plain comparisons and a prefix test, so the filter reaches the Parquet scan."""
    return (
        F.col("invoice").startswith("C") & (F.col("quantity") < 0) & price_ok() & time_ok() & customer_ok()
    )


def reject_reason() -> Column:
    """The first staging rule a raw line breaks, NULL when the line is kept."""
    return (
        F.when(~F.coalesce(quantity_ok(), F.lit(False)), F.lit("quantity"))
        .when(~F.coalesce(price_ok(), F.lit(False)), F.lit("price"))
        .when(~time_ok(), F.lit("invoice_date"))
        .when(~customer_ok(), F.lit("customer"))
    )


def _typed_columns() -> dict[str, Column]:
    unit_price = to_money(F.col("price"))
    return {
        "invoice_no": F.col("invoice").cast("string"),
        "stock_code": F.col("stock_code").cast("string"),
        "description": clean_text(F.col("description")),
        "quantity": F.col("quantity").cast("bigint"),
        "unit_price": unit_price,
        "line_amount": money_times_count(F.col("quantity"), unit_price),
        "invoice_ts": F.col("invoice_time").cast("timestamp_ntz"),
        "invoice_date": F.to_date(F.col("invoice_time")),
        "customer_id": customer_number_to_id(F.col("customer_no")),
        "country": clean_text(F.col("country")),
    }


def stage_lines(raw: DataFrame, load_ts: dt.datetime | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid sale lines, typed: exact money, trimmed text, integer-text customer ids.

    A line is kept when quantity > 0, price > 0 and not NaN, and it has an invoice
    time and a customer number. Repeated lines stay. ``load_ts`` stamps every row of
    the run; by default it is the query's start time. Raw columns named in
    ``carry`` (such as the landing day) are passed through after the staged ones.
    """
    typed = _typed_columns()
    stamp = F.lit(load_ts).cast("timestamp") if load_ts is not None else F.current_timestamp()
    return raw.filter(keep_filter()).select(
        *[typed[c].alias(c) for c in STAGED_COLUMNS[:-1]], stamp.alias("load_ts"), *carry
    )


def stage_lines_minimal(raw: DataFrame) -> DataFrame:
    """The short staging form: eight columns, raw country, lines without a time kept."""
    typed = _typed_columns()
    return raw.filter(keep_filter(require_time=False)).select(
        typed["invoice_no"].alias("invoice_no"),
        typed["stock_code"].alias("stock_code"),
        typed["quantity"].alias("quantity"),
        typed["unit_price"].alias("unit_price"),
        typed["line_amount"].alias("line_amount"),
        typed["invoice_date"].alias("invoice_date"),
        typed["customer_id"].alias("customer_id"),
        F.col("country").alias("country"),
    )


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines staging drops, unchanged, each with the first rule it breaks."""
    return raw.filter(~keep_rule()).withColumn("reason", reject_reason())


def raw_rule_counts(raw: DataFrame) -> DataFrame:
    """One row: how many raw lines break each staging rule on its own, and how many stay."""
    q, p = F.col("quantity"), F.col("price")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(q.isNull()).alias("qty_null"),
        F.count_if(q <= 0).alias("qty_not_positive"),
        F.count_if(p.isNull()).alias("price_null"),
        F.count_if(F.isnan(p)).alias("price_nan"),
        F.count_if((p <= 0) & ~F.isnan(p)).alias("price_not_positive"),
        F.count_if(F.col("invoice_time").isNull()).alias("ts_null"),
        F.count_if(F.col("customer_no").isNull()).alias("customer_null"),
        F.count_if(keep_rule()).alias("kept_rows"),
    )


def lines_landed_until(raw: DataFrame, run_date: dt.date | None) -> DataFrame:
    """The raw extract of a run: lines landed on or before the run date (all if None)."""
    if run_date is None:
        return raw
    return raw.filter(F.col("ingestion_dt") <= F.lit(run_date))

"""Landed CSV extracts: parse text lines into typed raw lines, quarantine the rest.

The landed files are held one physical text line per row (file, line number,
landing day, text). Parsing is a single projection over those rows, so it runs
in parallel over any number and size of files with no shuffle; only the
per-file inventory groups by file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import csvline

QUARANTINE_COLUMNS = ["file_name", "line_no", "ingestion_dt", "record", "reason"]


def parse_landed_lines(text: DataFrame) -> DataFrame:
    """Every landed line with its typed fields and the first reason it fails (or NULL).

    Line 1 of a file is its header and is never a data line; it keeps a NULL reason
    and is flagged by ``is_first_line``. The parse runs as a chain of projections,
    each reading the columns the previous one computed: Catalyst keeps a projection
    separate when it would otherwise repeat a costly expression, so each line is
    parsed once and each field converted once.
    """
    lines = text.select("file_name", "line_no", "ingestion_dt", "record").withColumn("_line", csvline.without_line_end(F.col("record")))
    split = lines.withColumns(
        {
            "_fields": csvline.csv_fields(F.col("_line")),
            "_is_header": csvline.without_bom(F.col("_line")) == csvline.EXTRACT_HEADER,
        }
    )
    fields = split.withColumns({f"_f{i}": csvline.field_text(F.col("_fields"), i) for i in range(csvline.FIELDS)})
    typed = fields.withColumns(
        {
            "_quantity": csvline.parse_long(F.col("_f3")),
            "_invoice_time": csvline.parse_timestamp(F.col("_f4")),
            "_price": csvline.parse_number(F.col("_f5"), allow_nan=True),
            "_customer_no": csvline.parse_number(F.col("_f6"), allow_nan=False),
        }
    )
    first = F.col("line_no") == 1
    reason = (
        F.when(first, F.lit(None).cast("string"))
        .when(F.col("_line") == "", F.lit("empty"))
        .when(F.col("_is_header"), F.lit("header"))
        .when(F.col("_fields.malformed").isNotNull(), F.lit("field_count"))
        .when(F.col("_f3").isNotNull() & F.col("_quantity").isNull(), F.lit("quantity"))
        .when(F.col("_f4").isNotNull() & F.col("_invoice_time").isNull(), F.lit("invoice_date"))
        .when(F.col("_f5").isNotNull() & F.col("_price").isNull(), F.lit("price"))
        .when(F.col("_f6").isNotNull() & F.col("_customer_no").isNull(), F.lit("customer_id"))
    )
    row = F.struct(
        F.col("_f0").alias("invoice"),
        F.col("_f1").alias("stock_code"),
        F.col("_f2").alias("description"),
        F.col("_quantity").alias("quantity"),
        F.col("_invoice_time").alias("invoice_time"),
        F.col("_price").alias("price"),
        F.col("_customer_no").alias("customer_no"),
        F.col("_f7").alias("country"),
    )
    return typed.select(
        "file_name",
        "line_no",
        "ingestion_dt",
        "record",
        first.alias("is_first_line"),
        F.when(first, F.col("_is_header")).alias("header_ok"),
        reason.alias("reason"),
        row.alias("typed"),
    )


def _only(parsed: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """Rows where ``keep`` holds, selected by a generator rather than a filter.

    A filter on a parsed value would be pushed below the parse and inline the
    whole parse into the predicate; a generator keeps the parse a single
    projection evaluated once per line.
    """
    return parsed.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


def _for_day(text: DataFrame, day: dt.date | None) -> DataFrame:
    return text if day is None else text.filter(F.col("ingestion_dt") == F.lit(day))


def load_raw_csv(text: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Typed raw invoice lines of one landing day (every day when ``day`` is None).

    The day filter reads only that day's rows of a date-partitioned landing.
    """
    parsed = parse_landed_lines(_for_day(text, day))
    keep = ~F.col("is_first_line") & F.col("reason").isNull()
    return _only(parsed, keep, [F.col("typed.*"), F.col("ingestion_dt")])


def quarantine_landed_records(text: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Every landed line, other than a file's first, that yields no typed row, with why."""
    parsed = parse_landed_lines(_for_day(text, day))
    return _only(parsed, F.col("reason").isNotNull(), [F.col(c) for c in QUARANTINE_COLUMNS])


def split_outcomes(text: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Every landed line except file headers, parsed once, with ``outcome`` 'typed' or
    'quarantine': typed lines carry the raw-line columns and their file and line
    number; quarantined lines also keep their text and the reason.

    Writing this partitioned by ``outcome`` loads typed lines and quarantine in one pass.
    """
    parsed = parse_landed_lines(_for_day(text, day))
    typed = F.col("reason").isNull()
    outcome = F.when(typed, F.lit("typed")).otherwise(F.lit("quarantine"))
    return _only(
        parsed,
        ~F.col("is_first_line") | F.col("reason").isNotNull(),
        [
            outcome.alias("outcome"),
            F.col("typed.*"),
            F.col("file_name"),
            F.col("line_no"),
            F.col("ingestion_dt"),
            F.when(~typed, F.col("record")).alias("record"),
            F.col("reason"),
        ],
    )


def latest_landings(text: DataFrame, until: dt.date | None = None) -> DataFrame:
    """The rows of each extract's latest landing, up to day ``until`` if given.

    An extract is known by its file name without folders. A later landing replaces an
    earlier one whole, even when it holds fewer lines. The list of extracts goes to every
    task, so that the lines of a large extract stay spread.
    """
    rows = text if until is None else text.filter(F.col("ingestion_dt") <= F.lit(until))
    named = rows.withColumn("_extract", F.regexp_extract("file_name", r"([^/]*)$", 1))
    latest = named.groupBy("_extract").agg(F.max("ingestion_dt").alias("ingestion_dt"))
    return named.join(F.broadcast(latest), ["_extract", "ingestion_dt"], "left_semi").select(text.columns)


def landed_file_inventory(text: DataFrame) -> DataFrame:
    """Per file: lines, valid data lines, quarantined lines and whether the header is right."""
    parsed = parse_landed_lines(text)
    return parsed.groupBy("file_name").agg(
        F.min("ingestion_dt").alias("ingestion_dt"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_first_line") & F.col("reason").isNull()).alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        F.coalesce(F.max(F.col("header_ok").cast("int")) == 1, F.lit(False)).alias("header_ok"),
    )

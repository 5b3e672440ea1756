"""Removing copies of raw lines that were landed again on a later day.

Within one landing day, repeated lines are genuine (the source really holds them
twice); across days, a line that appears again is a re-delivery. For each line
content the result keeps as many rows as its largest count on any single day,
all dated to the earliest day it landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.selection import split_by_keys
from tillroll.sources.tables import RAW_CONTENT_COLUMNS, RAW_LINE_COLUMNS

# Rows of one group generated by a single task before the work is spread out.
REPEAT_CHUNK = 1 << 16


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (the column is dropped; counts below 1 give no row).

    Ordinary rows are expanded in place. A row whose count exceeds ``chunk`` (a
    group of copies holding a large share of the data) is first cut into chunks
    that are spread over tasks by hashing the chunk rows only (not the data), so
    no single task generates the whole group.
    """
    n = F.col(count_col)
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = df.filter((n >= 1) & (n <= chunk)).select("*", F.explode(F.sequence(F.lit(1), n)).alias("_i"))
    big = (
        df.filter(n > chunk)
        .select("*", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))).alias("_c"))
        .repartition(spread, F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_c"))
        .select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), n - F.col("_c") * chunk))).alias("_i"))
        .drop("_c")
    )
    return small.unionByName(big).drop("_i", count_col)


def content_hash() -> Column:
    """A number that equal contents share; different contents seldom do."""
    return F.xxhash64(*RAW_CONTENT_COLUMNS)


def landing_day() -> Column:
    """The landing day for comparisons, where an unknown day is a day of its own."""
    return F.coalesce("ingestion_dt", F.lit("0001-01-01").cast("date"))


def dedupe_redelivered_lines(raw: DataFrame) -> DataFrame:
    """Raw lines without re-landed copies; genuine repeats within a landing are kept.

    Contents compare on the eight source columns, NULL equal to NULL and NaN to
    NaN. Lines whose content landed on a single day stay as they are; hashes of the
    contents, which are much smaller than the lines, tell which these are. The others
    are counted per (content, day) and then per content, with map-side combining, so a
    heavily repeated line is collapsed before any shuffle; their rows are then
    regenerated from the counts. Contents that share a hash by chance are counted too,
    which changes nothing.
    """
    lines = raw.select(*RAW_LINE_COLUMNS, content_hash().alias("content"))
    days = lines.groupBy("content").agg(F.min(landing_day()).alias("first"), F.max(landing_day()).alias("last"))
    again, once = split_by_keys(lines, days.filter("first < last"), "content")
    per_day = again.groupBy(*RAW_CONTENT_COLUMNS, "ingestion_dt").agg(F.count(F.lit(1)).alias("n"))
    per_content = per_day.groupBy(*RAW_CONTENT_COLUMNS).agg(
        F.max("n").alias("copies"), F.min("ingestion_dt").alias("ingestion_dt")
    )
    return once.select(*RAW_LINE_COLUMNS).unionByName(repeat_rows(per_content, "copies").select(*RAW_LINE_COLUMNS))

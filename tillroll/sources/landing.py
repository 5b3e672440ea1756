"""The landing area: extract files stored one text line per row, by landing day.

A landing root is a day-partitioned store (see ``daystore``) keyed by
``ingestion_dt``. Landing a file on day D adds a new version of partition D in which
that file is replaced whole; the day's other files, other days, the source and earlier
versions stay untouched, and nothing is deleted.

Files are kept as records rather than bytes: every line keeps its exact text
(byte order mark, quotes, padding and carriage return included) and its 1-based
line number, so large files land and load in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.daystore import DayPartitionedStore
from tillroll.sources.tables import LANDED_TEXT_SCHEMA


def land_files(text: DataFrame, root: str, day: dt.date | None = None, source_root: str | None = None) -> str | None:
    """Land the files in ``text`` (landed-text rows) on day ``day``, or each on its own day.

    The file keeps its base name under the new day. Returns the landing version. When
    the text was read from a landing area, ``source_root`` names it: a file whose target
    is the file itself is then left alone, and None is returned if no other is left.
    """
    target = F.lit(day).cast("date") if day is not None else F.col("ingestion_dt")
    base = F.regexp_extract(F.col("file_name"), r"([^/]*)$", 1)
    store = DayPartitionedStore(text.sparkSession, root)
    landed = F.concat(F.lit("ingestion_dt="), F.date_format(target, "yyyy-MM-dd"), F.lit("/"), base)
    if source_root is not None and source_root.rstrip("/") == store.root:
        text = text.filter(F.col("file_name") != landed)
        if text.isEmpty():
            return None
    rows = text.select(
        landed.alias("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("record"),
        target.alias("ingestion_dt"),
    )
    days = [r[0] for r in rows.select("ingestion_dt").distinct().collect()]
    columns = rows.columns
    others = store.read(days, schema=LANDED_TEXT_SCHEMA).join(rows.select("file_name").distinct(), "file_name", "left_anti")
    return store.write_days(rows.unionByName(others.select(*columns)))


def read_landing(spark: SparkSession, root: str, days: list[dt.date] | None = None) -> DataFrame:
    """Current content of a landing root as landed-text rows (optionally some days only)."""
    df = DayPartitionedStore(spark, root).read(days, schema=LANDED_TEXT_SCHEMA)
    return df.select("file_name", "line_no", "ingestion_dt", "record")

"""Reading CSV extract files directly with Spark's CSV reader.

The extract files carry one header line, comma-separated fields quoted with ``"``
and doubled quotes inside quoted fields. Spark's default escape character is a
backslash, which would misread a field such as ``"7"", OAK"``, so the quote is also
the escape. Types come from an explicit schema by default; inference is optional
(it turns codes such as ``007`` into numbers and is slower, since it reads twice).
Lines that do not fit the schema are kept aside in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import RAW_LINE_COLUMNS

EXTRACT_SCHEMA = (
    "Invoice string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
    "Price double, `Customer ID` double, Country string, _corrupt_record string"
)


def read_csv_extracts(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Raw invoice lines from CSV extract files under ``path`` (a file, folder or glob).

    Returns the eight source fields renamed to the raw-line columns, plus
    ``ingestion_dt`` when the files sit in ``ingestion_dt=YYYY-MM-DD`` folders, and
    ``_corrupt_record`` holding the text of lines that did not parse (schema mode).
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if infer:
        df = reader.option("inferSchema", True).csv(path)
    else:
        df = reader.schema(EXTRACT_SCHEMA).option("columnNameOfCorruptRecord", "_corrupt_record").csv(path)
    renamed = df.select(
        *[F.col(f"`{src}`").alias(dst) for src, dst in zip(df.columns[:8], RAW_LINE_COLUMNS[:8])],
        *[c for c in df.columns[8:]],
    )
    return renamed

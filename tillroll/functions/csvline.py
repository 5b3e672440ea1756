"""Parsing one CSV text line per row with Spark's own CSV reader.

Lines are parsed one per row inside the JVM, so landed files of any size parse in
parallel; the conversions below then check each field's text strictly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column header that every extract file starts with.
EXTRACT_HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
BYTE_ORDER_MARK = "\ufeff"

FIELDS = 8
_FIELD_SCHEMA = ", ".join(f"f{i} string" for i in range(FIELDS)) + ", malformed string"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}

# The CSV reader gives up on a line of more than 20,480 fields. Lines with so many commas are
# rare; of these, quoted fields are left out before the commas that separate fields are counted.
MANY_COMMAS = 20_000
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'

_INTEGER = r"^-?[0-9]+\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def without_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def without_bom(line: Column) -> Column:
    """The line without one leading byte order mark."""
    return F.regexp_replace(line, rf"^{BYTE_ORDER_MARK}", "")


def _commas(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))


def csv_fields(line: Column) -> Column:
    """Struct of the fields ``f0`` to ``f7``; ``malformed`` is set unless there are eight."""
    long = (F.length(line) > MANY_COMMAS) & (_commas(line) > MANY_COMMAS)
    endless = long & (_commas(F.regexp_replace(line, _QUOTED_FIELD, "")) > MANY_COMMAS)
    readable = F.when(endless, F.lit("," * FIELDS)).otherwise(line)  # one field too many as well
    return F.from_csv(readable, _FIELD_SCHEMA, _CSV_OPTIONS)


def field_text(fields: Column, i: int) -> Column:
    """Text of field ``i``; NULL when empty, quoted or not."""
    text = fields[f"f{i}"]
    return F.when(F.length(text) > 0, text)


def parse_long(text: Column) -> Column:
    """Optional minus and digits as bigint; NULL when malformed or out of range."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real calendar time, as timestamp_ntz."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_number(text: Column, allow_nan: bool) -> Column:
    """A plain or exponent-form number as double; ``NaN`` only when allowed."""
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if allow_nan:
        return F.when(text == "NaN", F.lit(float("nan"))).otherwise(number)
    return number

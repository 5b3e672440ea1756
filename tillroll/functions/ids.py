"""Identifier normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_number_to_id(col: Column) -> Column:
    """A customer number held as a double (``15500.0``) as integer text (``'15500'``).

    Rounded half up (away from zero), written in plain digits without exponent.
    """
    return F.round(col, 0).try_cast("decimal(38,0)").cast("string")

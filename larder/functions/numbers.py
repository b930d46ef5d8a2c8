"""Casting numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, surrounded by optional blanks.
DECIMAL_TEXT_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"


def parse_decimal_text(text: Column) -> Column:
    """Read a price written as text, as a double.

    Surrounding blanks are ignored and every digit is kept (``3.1550000000000002``
    keeps that value).  Anything that is not a plain decimal number (``N/A``,
    ``1,25``, a blank cell) gives NULL instead of failing the job.
    """
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), F.trim(text).try_cast("double"))

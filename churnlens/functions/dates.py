"""Strict parsing of year-month-day texts into dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A 4-digit year, a 1- or 2-digit month and a 1- or 2-digit day joined by '-',
# with nothing else around them, not even a line break; ASCII digits only.
DAY_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_day(col: str | Column, dtype: T.DataType | None = None) -> Column:
    """Date from text such as ``2021-03-05`` or ``2021-3-5``; anything else is null.

    Texts must match ``DAY_TEXT_PATTERN`` and name a real calendar day, so
    ``2021-02-30``, ``2021/03/05``, an empty text or a leading blank give null.
    Columns that already hold dates or timestamps are cast instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and not isinstance(dtype, T.StringType):
        return c.cast("date")
    # The pattern fixes the shape; the cast then reads it and rejects impossible days.
    return F.when(c.rlike(DAY_TEXT_PATTERN), c.try_cast("date"))


def day_text_problem(col: str | Column) -> Column:
    """True when a non-null text cannot be read by ``parse_day``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_day(c).isNull()

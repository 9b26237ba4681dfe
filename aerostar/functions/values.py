"""Column expressions for landed CSV text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostar.schema import NULL_TOKENS

# Nothing may follow the day, not even a line break.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the field is null or exactly one of the null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def text_or_null(c: str | Column) -> Column:
    """The field verbatim, or null when it is missing."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def number_or_null(c: str | Column) -> Column:
    """The field read as a double; missing or unreadable text gives null."""
    return text_or_null(c).try_cast("double")


def number_or_zero(c: str | Column) -> Column:
    """The field read as a double, zero when missing."""
    return F.coalesce(number_or_null(c), F.lit(0.0))


def flag(c: str | Column) -> Column:
    """A 0/1 flag written as decimal text such as ``1.00``; missing or out-of-range text stays null."""
    return number_or_null(c).try_cast("int")


def parse_date(c: str | Column) -> Column:
    """A calendar date written exactly ``yyyy-MM-dd``; anything else gives null."""
    c = text_or_null(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))

"""Sheet-level expressions: declared width from a used-range dimension, row predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def declared_columns(dimension: Column) -> Column:
    """Column count of a used range such as ``A1:N2301`` (14), or of a single cell ``C7`` (3).

    The letters of the last cell reference are read as a base-26 column number, A = 1.
    """
    letters = F.upper(F.regexp_extract(dimension, "([A-Za-z]+)[0-9]*$", 1))
    number = F.aggregate(
        F.split(letters, ""),
        F.lit(0),
        lambda acc, ch: F.when(ch == "", acc).otherwise(acc * 26 + F.ascii(ch) - 64),
    )
    return F.when(dimension.isNull() | (letters == ""), F.lit(None)).otherwise(number).cast("int")


def has_value(cells: Column) -> Column:
    """True if a cells list holds at least one non-null value (``array_max`` skips nulls and
    stays inside generated code, unlike a lambda)."""
    return F.coalesce(F.array_max(cells).isNotNull(), F.lit(False))


def last_value(cells: Column) -> Column:
    """1-based position of the last non-null value in a cells list, 0 without one."""
    positions = F.transform(cells, lambda x, i: F.when(x.isNotNull(), i + 1))
    return F.when(F.get(cells, F.size(cells) - 1).isNotNull(), F.size(cells)).otherwise(F.coalesce(F.array_max(positions), F.lit(0)))


def has_value_beyond(cells: Column, width: Column) -> Column:
    """True if a cells list holds a non-null value at a 1-based position above ``width``."""
    tail = F.slice(cells, F.greatest(width, F.lit(0)) + 1, F.greatest(F.size(cells), F.lit(1)))
    return F.coalesce(F.array_max(tail).isNotNull(), F.lit(False))

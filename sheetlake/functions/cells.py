"""Rendering of stored workbook cells into the text a landed table keeps.

A stored cell is a value string plus a kind code:

* ``s`` text, ``e`` error text, ``f`` formula (its cached value, null without one): unchanged
* ``n`` number: the stored digits unchanged, no display format applied
* ``b`` boolean stored as ``0``/``1``: ``false``/``true``
* ``date`` number with a date format: serial days counted from day 0 of the workbook's date
  system (1899-12-30 for 1900, 1904-01-01 for 1904), the fraction being the time of day,
  rounded to the millisecond and written ``yyyy-MM-dd HH:mm:ss`` plus ``.SSS`` if not zero
* no kind (no cell): null

Everything is a built-in Spark expression, so rendering stays inside whole-stage codegen and
never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Day 0 of the two workbook date systems.
DAY_ZERO_1900 = "1899-12-30"
DAY_ZERO_1904 = "1904-01-01"


def render_date(value: Column, date_system: Column) -> Column:
    """Serial day number (text) to ``yyyy-MM-dd HH:mm:ss[.SSS]`` in the given date system.

    The instant is a ``TIMESTAMP_NTZ`` (day 0 plus whole milliseconds), so formatting does not
    depend on the session time zone; the expression stays small enough for generated code.
    """
    serial = value.try_cast("decimal(38,12)")
    total_ms = F.round(serial * F.lit(MS_PER_DAY), 0).cast("long")
    zero = F.when(date_system == 1904, F.lit(DAY_ZERO_1904 + " 00:00:00")).otherwise(F.lit(DAY_ZERO_1900 + " 00:00:00")).cast("timestamp_ntz")
    stamp = F.timestamp_add("MILLISECOND", total_ms, zero)
    return F.when(
        total_ms % 1000 != 0, F.date_format(stamp, "yyyy-MM-dd HH:mm:ss.SSS")
    ).otherwise(F.date_format(stamp, "yyyy-MM-dd HH:mm:ss"))


def render_cell(value: Column, kind: Column, date_system: Column) -> Column:
    """Text of one stored cell, per the rules in the module docstring."""
    return (
        F.when(kind.isNull(), F.lit(None).cast("string"))
        .when(kind == "b", F.when(value == "1", "true").when(value == "0", "false").otherwise(value))
        .when(kind == "date", render_date(value, date_system))
        .otherwise(value)
    )


def render_cells(cells: Column, kinds: Column, date_system: Column) -> Column:
    """``array<string>`` of rendered cells, position by position, same length as ``cells``."""
    return F.transform(
        cells,
        lambda v, i: render_cell(v, F.get(kinds, i), date_system),
    )

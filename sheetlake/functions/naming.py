"""Naming rules: header cells to column names, sheet names to landing folder names.

Column names (``clean_name`` then ``unique_names``):

1. remove leading and trailing white space (the Unicode White_Space set plus the ASCII
   separators U+001C..U+001F, i.e. what Python's ``str.strip`` removes);
2. replace every character that is not a Unicode letter, a Unicode number or ``_`` by one
   ``_`` (runs are not merged, nothing is trimmed);
3. lower-case; a null or empty result becomes ``col``;
4. left to right, keep a name that is not taken, else append ``_k`` with the smallest k >= 1
   giving a free name.  Every name given out is taken, and so are the three lineage column
   names from the start, so a header cell ``Sheet Name`` lands as ``sheet_name_1``.

Folder names (``folder_name``): every character other than an ASCII letter, ASCII digit or
``_`` becomes one ``_``; case is kept and nothing is trimmed, so ``A B`` and ``A-B`` share
the folder ``A_B``.

Steps 1-3 and folder names are JVM expressions.  Step 4 is sequential over one header, so it
runs as an Arrow-batched pandas UDF over whole header arrays (one array per sheet or entry).
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The lineage columns every landed table ends with, in this order.
LINEAGE_COLUMNS = ("source_file_name", "sheet_name", "ingestion_timestamp")

_WS_CLASS = "[\\p{IsWhite_Space}\\x1c-\\x1f]"
_NON_WORD = "[^\\p{L}\\p{N}_]"
_NON_FOLDER = "[^A-Za-z0-9_]"


def clean_name(cell: Column) -> Column:
    """Steps 1-3 of the column naming rules, as a Spark expression."""
    stripped = F.regexp_replace(cell, f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")
    lowered = F.lower(F.regexp_replace(stripped, _NON_WORD, "_"))
    return F.when(cell.isNull() | (lowered == ""), F.lit("col")).otherwise(lowered)


def shown_name(cell: Column) -> Column:
    """Header cell as a person reads it: stripped of outer white space, ``col`` when null."""
    stripped = F.regexp_replace(cell, f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")
    return F.when(cell.isNull(), F.lit("col")).otherwise(stripped)


def folder_name(sheet_name: Column) -> Column:
    """Landing folder of a sheet: non ASCII word characters become ``_``, case kept."""
    return F.regexp_replace(sheet_name, _NON_FOLDER, "_")


def strip_one_slash(path: Column) -> Column:
    """A landing root without one trailing ``/``."""
    return F.regexp_replace(path, "/$", "")


# Python mirrors of the same rules, used by the UDF below and by driver-side code that
# builds write plans from a handful of header names.
def clean_name_py(cell: str | None) -> str:
    if cell is None:
        return "col"
    name = "".join(ch if (ch.isalnum() or ch == "_") else "_" for ch in cell.strip()).lower()
    return name or "col"


def folder_name_py(sheet_name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", sheet_name)


def unique_names(names, reserved=LINEAGE_COLUMNS) -> list[str]:
    """Step 4: make names unique left to right (smallest free ``_k`` suffix)."""
    taken = set(reserved)
    next_k: dict[str, int] = {}
    out = []
    for name in names:
        if name in taken:
            k = next_k.get(name, 1)
            while f"{name}_{k}" in taken:
                k += 1
            next_k[name] = k
            name = f"{name}_{k}"
        taken.add(name)
        out.append(name)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def unique_names_udf(headers: pd.Series) -> pd.Series:
    """Arrow-batched step 4 over a column of ``array<string>`` cleaned headers."""
    return headers.map(lambda names: None if names is None else unique_names(list(names)))


def column_names(header_cells_rendered: Column) -> Column:
    """Final column names for an ``array<string>`` of rendered header cells."""
    return unique_names_udf(F.transform(header_cells_rendered, clean_name))

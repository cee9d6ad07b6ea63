"""Header promotion for manifest entries: header row, data rows, width and column names.

For an entry of a valid manifest, the workbook is the highest version of ``input_path``
uploaded by ``submitted_at`` and must hold a sheet named exactly ``sheet_name``.  Then:

* header = the first stored row with ``row_index >= header_row_index``;
* data rows = stored rows after the header with ``row_index >= data_start_row_index``
  (blank and repeated rows are kept);
* width w = the larger of the header's cell count and the declared dimension's columns;
* column names = the header cells rendered, cleaned and made unique (``functions.naming``).

An entry with a non-null value beyond w, or without header or data rows, lands nothing.

The plan: entries are small next to ``sheet_rows``.  The header search is an aggregate
(partial ``min`` per entry before the shuffle), the data rows a join filtered by row number,
and per-entry checks are aggregates joined back as one row per entry, so a hot sheet never
lands in one task except where a single output file is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions.cells import render_cell, render_cells
from sheetlake.functions.naming import clean_name, column_names, shown_name
from sheetlake.functions.sheets import declared_columns, last_value
from sheetlake.plans.current import sql_render
from sheetlake.plans.manifests import resolve_workbooks, with_routing
from sheetlake.plans.statements import header_cells_cte
from sheetlake.sources.tables import Tables

ENTRY_KEY = ["manifest_id", "entry_no"]


def sheet_catalog(sheets: DataFrame) -> DataFrame:
    """One row per (upload_id, sheet_name) with its declared column count."""
    return sheets.groupBy("upload_id", "sheet_name").agg(
        F.max(declared_columns(F.col("dimension"))).alias("declared_columns")
    )


def resolved_entries(t: Tables) -> DataFrame:
    """All entries with routing, validity, the workbook read and whether it holds the sheet."""
    e = resolve_workbooks(with_routing(t.manifest_entries), t.workbook_uploads)
    cat = sheet_catalog(t.workbook_sheets).withColumn("has_sheet", F.lit(True))
    return e.join(cat, ["upload_id", "sheet_name"], "left").withColumn(
        "has_sheet", F.coalesce(F.col("has_sheet"), F.lit(False))
    )


def readable_entries(t: Tables) -> DataFrame:
    """Entries of valid manifests whose workbook holds the sheet (the ones a header is sought for)."""
    return resolved_entries(t).where(F.col("manifest_valid") & F.col("has_sheet"))


def _entry_rows(t: Tables, entries: DataFrame, *content: str) -> DataFrame:
    rows = t.sheet_rows.select("upload_id", "sheet_name", "row_index", *content)
    e = entries.select(*ENTRY_KEY, "upload_id", "sheet_name", "header_row_index", "data_start_row_index")
    return rows.join(e, ["upload_id", "sheet_name"]).where(F.col("row_index") >= F.col("header_row_index"))


def header_rows(t: Tables, entries: DataFrame) -> DataFrame:
    """Entries that have a header row, with ``header_row`` only; no cells are moved for it."""
    first = _entry_rows(t, entries).groupBy(*ENTRY_KEY).agg(F.min("row_index").alias("header_row"))
    return entries.join(first, ENTRY_KEY)


def entry_headers(t: Tables, entries: DataFrame) -> DataFrame:
    """Entries that have a header row, with ``header_row``, rendered ``header_cells``, ``width``
    and final ``names`` (one per position 1..width)."""
    first = _entry_rows(t, entries, "cells", "kinds").groupBy(*ENTRY_KEY).agg(F.min(F.struct("row_index", "cells", "kinds")).alias("h"))
    e = entries.join(first, ENTRY_KEY)
    rendered = render_cells(F.col("h.cells"), F.col("h.kinds"), F.col("date_system"))
    width = F.greatest(F.size("h.cells"), F.coalesce(F.col("declared_columns"), F.lit(0)))
    e = e.select(
        "*",
        F.col("h.row_index").alias("header_row"),
        rendered.alias("header_cells"),
        width.alias("width"),
    ).drop("h")
    padded = F.transform(F.sequence(F.lit(1), F.col("width")), lambda i: F.get(F.col("header_cells"), i - 1))
    return e.withColumn("raw_names", F.when(F.col("width") > 0, padded).otherwise(F.array().cast("array<string>"))).withColumn(
        "names", column_names(F.col("raw_names"))
    )


def entry_data_rows(t: Tables, headers: DataFrame) -> DataFrame:
    """Data rows of entries with a header: entry key, row_index, cells, kinds, width, date_system."""
    return _after_header(t.sheet_rows.select("upload_id", "sheet_name", "row_index", "cells", "kinds"), headers)


def _after_header(rows: DataFrame, headers: DataFrame) -> DataFrame:
    h = headers.select(*ENTRY_KEY, "upload_id", "sheet_name", "header_row", "data_start_row_index", "width", "date_system")
    return rows.join(h, ["upload_id", "sheet_name"]).where(
        (F.col("row_index") > F.col("header_row")) & (F.col("row_index") >= F.col("data_start_row_index"))
    )


def entry_checks(t: Tables, headers: DataFrame) -> DataFrame:
    """Per entry: data row count and whether some row holds a value beyond the width.

    Rows are joined with their entries by the place of their last value, without their cells.
    """
    rows = t.sheet_rows.select("upload_id", "sheet_name", "row_index", last_value(F.col("cells")).alias("last_value"))
    return _after_header(rows, headers).groupBy(*ENTRY_KEY).agg(
        F.count(F.lit(1)).alias("n_data_rows"),
        F.max(F.col("last_value") > F.greatest("width", F.lit(0))).alias("ragged"),
    )


def long_cells(data_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Data rows in long form: one row per data row and position 1..width with name and value."""
    joined = data_rows.join(names.select(*ENTRY_KEY, "names"), ENTRY_KEY)
    exploded = joined.select(
        *ENTRY_KEY, "row_index", "cells", "kinds", "date_system", F.posexplode("names").alias("pos0", "column_name")
    )
    value = render_cell(F.get(F.col("cells"), F.col("pos0")), F.get(F.col("kinds"), F.col("pos0")), F.col("date_system"))
    return exploded.select(
        *ENTRY_KEY, "row_index", (F.col("pos0") + 1).alias("position"), "column_name", value.alias("value")
    )


def header_plan(t: Tables):
    """(headers, data_rows, checks) for all readable entries."""
    headers = entry_headers(t, readable_entries(t))
    return headers, entry_data_rows(t, headers), entry_checks(t, headers)


def _header_positions(headers: DataFrame) -> DataFrame:
    return headers.select(
        *ENTRY_KEY,
        F.posexplode(F.arrays_zip(F.col("raw_names").alias("raw_name"), F.col("names").alias("column_name"))).alias("pos0", "z"),
    ).select(
        *ENTRY_KEY,
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("z.raw_name").alias("raw_name"),
        F.col("z.column_name").alias("column_name"),
    )


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Header cells of each entry cleaned into column names (duplicates still possible)."""
    t = Tables(spark, root)
    h = entry_headers(t, readable_entries(t))
    return _header_positions(h).select(*ENTRY_KEY, "position", "raw_name", clean_name(F.col("raw_name")).alias("name"))


def dedupe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned header names made unique left to right, lineage column names being taken."""
    t = Tables(spark, root)
    h = entry_headers(t, readable_entries(t))
    return _header_positions(h).select(*ENTRY_KEY, "position", clean_name(F.col("raw_name")).alias("name"), "column_name")


def column_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Header cells whose landed name differs from the cell as shown (stripped, ``col`` if null)."""
    t = Tables(spark, root)
    h = entry_headers(t, readable_entries(t))
    p = _header_positions(h).select(*ENTRY_KEY, "position", shown_name(F.col("raw_name")).alias("shown"), "column_name")
    return p.where(F.col("shown") != F.col("column_name"))


def nonempty_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose sheet has at least one data row, with the count (before the width check)."""
    t = Tables(spark, root)
    headers, _data, checks = header_plan(t)
    return headers.join(checks, ENTRY_KEY).select(
        *ENTRY_KEY,
        F.col("input_path").alias("source_file_name"),
        "sheet_name",
        F.col("n_data_rows").alias("n_rows"),
    )


def promote_header(spark: SparkSession, root: str) -> DataFrame:
    """Every landable entry in long form: data row, position, column name and rendered value."""
    t = Tables(spark, root)
    headers, data, checks = header_plan(t)
    good = checks.where(~F.col("ragged")).select(*ENTRY_KEY)
    names = headers.join(good, ENTRY_KEY, "left_semi")
    return long_cells(data.join(good, ENTRY_KEY, "left_semi"), names)


# ---------------------------------------------------------------------------------------------
# The same header steps stated in SQL (DuckDB dialect), for checking the plans above.

NORMALIZE_COLUMNS_SQL = header_cells_cte() + """
SELECT manifest_id, entry_no, position, raw_name, name FROM cleaned
"""

DEDUPE_COLUMNS_SQL = header_cells_cte() + """
SELECT manifest_id, entry_no, position, name, column_name FROM deduped
"""

COLUMN_MAPPING_SQL = header_cells_cte() + """,
shown AS (
  SELECT c.manifest_id, c.entry_no, c.position,
         CASE WHEN c.raw_name IS NULL THEN 'col' ELSE regexp_replace(c.raw_name,
           '^[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g') END AS shown,
         d.column_name
  FROM cleaned c JOIN deduped d USING (manifest_id, entry_no, position))
SELECT * FROM shown WHERE shown <> column_name
"""


def _promote_sql() -> str:
    value = sql_render("s.cells[d.position]", "s.kinds[d.position]", "h.date_system")
    return header_cells_cte() + """
SELECT h.manifest_id, h.entry_no, s.row_index, d.position, d.column_name, """ + value + """ AS value
FROM shaped h
JOIN checks c USING (manifest_id, entry_no)
JOIN sheet_rows s ON s.upload_id = h.upload_id AND s.sheet_name = h.sheet_name
 AND s.row_index > h.header_row AND s.row_index >= h.data_start_row_index
JOIN deduped d ON d.manifest_id = h.manifest_id AND d.entry_no = h.entry_no
WHERE NOT c.ragged
"""


PROMOTE_HEADER_SQL = _promote_sql()

"""Current workbooks and their asset sheets: the shared frames of the asset reports.

* current rows: stored rows of the latest upload (highest version) of every path;
* key header of a sheet: the first stored row holding a cell that, rendered and cleaned into
  a column name, is ``asset_id``; its cells name the columns (made unique as landing does);
* data rows: stored rows after the key header; asset rows: those whose ``asset_id`` cell,
  rendered, is not null.

The key-header search is one aggregate per sheet (partial ``min`` before the shuffle), and
data rows come from joining rows to one header row per sheet, which adaptive execution
broadcasts while the header table is small and otherwise joins with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.cells import render_cell, render_cells
from sheetlake.functions.naming import clean_name, column_names
from sheetlake.plans.uploads import current_uploads, distinct_uploads
from sheetlake.sources.tables import Tables

SHEET_KEY = ["upload_id", "sheet_name"]
KEY_COLUMN = "asset_id"


def upload_rows(t: Tables, uploads: DataFrame) -> DataFrame:
    """Stored rows of the given uploads with path, version, upload time and date system."""
    u = uploads.select("upload_id", "path", "version", "uploaded_at", "date_system")
    return t.sheet_rows.select("upload_id", "sheet_name", "row_index", "cells", "kinds").join(u, "upload_id")


def current_rows(t: Tables) -> DataFrame:
    return upload_rows(t, current_uploads(t.workbook_uploads))


def all_rows(t: Tables) -> DataFrame:
    return upload_rows(t, distinct_uploads(t.workbook_uploads))


def _is_key_cell(value: Column, kind: Column, date_system: Column) -> Column:
    return clean_name(render_cell(value, kind, date_system)) == KEY_COLUMN


# A cell cleans to ``asset_id`` only if, between optional outer white space, it reads
# "asset", one character that is not a letter or number, then "id" (any ASCII case).  The
# pattern runs over a row's cells joined by U+0001, as one compiled expression per row, and
# only rows it accepts get the exact per-cell check.
_KEY_ROW_PATTERN = (
    r"(?i)(^|\x01)[\p{IsWhite_Space}\x1c-\x1f]*asset[^\p{L}\p{N}\x01]id[\p{IsWhite_Space}\x1c-\x1f]*(\x01|$)"
)


def may_hold_key(cells: Column) -> Column:
    """Cheap, codegen-friendly test that no row holding a key header cell can fail."""
    return F.array_join(cells, "\u0001", "").rlike(_KEY_ROW_PATTERN)


def key_headers(rows: DataFrame) -> DataFrame:
    """One row per sheet with a key header: ``header_row``, ``names``, ``n_header_cells``."""
    has_key = F.exists(
        F.arrays_zip(F.col("cells").alias("v"), F.col("kinds").alias("k")),
        lambda z: F.coalesce(_is_key_cell(z["v"], z["k"], F.col("date_system")), F.lit(False)),
    )
    first = (
        rows.where(may_hold_key(F.col("cells")))
        .where(has_key)
        .groupBy(*SHEET_KEY, "path", "version", "uploaded_at", "date_system")
        .agg(F.min(F.struct("row_index", "cells", "kinds")).alias("h"))
    )
    rendered = render_cells(F.col("h.cells"), F.col("h.kinds"), F.col("date_system"))
    return first.select(
        *SHEET_KEY, "path", "version", "uploaded_at", "date_system",
        F.col("h.row_index").alias("header_row"),
        F.size("h.cells").alias("n_header_cells"),
        column_names(rendered).alias("names"),
    )


def data_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Stored rows after each sheet's key header, with the sheet's ``names`` and ``header_row``."""
    h = headers.select(*SHEET_KEY, "header_row", "names", "n_header_cells")
    return rows.join(h, SHEET_KEY).where(F.col("row_index") > F.col("header_row"))


def cell_of(name: str) -> Column:
    """Rendered cell of the column called ``name`` (null if the sheet has no such column)."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.when(pos > 0, render_cell(F.get(F.col("cells"), (pos - 1).cast("int")), F.get(F.col("kinds"), (pos - 1).cast("int")), F.col("date_system")))


def asset_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows whose ``asset_id`` cell is not null, with ``asset_id`` added."""
    return data_rows(rows, headers).withColumn(KEY_COLUMN, cell_of(KEY_COLUMN)).where(F.col(KEY_COLUMN).isNotNull())


def long_values(rows: DataFrame) -> DataFrame:
    """Data rows (with ``names``) in long form: one row per named position with its value."""
    exploded = rows.select(
        "*", F.posexplode("names").alias("pos0", "column_name")
    )
    value = render_cell(F.get(F.col("cells"), F.col("pos0")), F.get(F.col("kinds"), F.col("pos0")), F.col("date_system"))
    return exploded.withColumn("position", (F.col("pos0") + 1).cast("int")).withColumn("value", value).withColumn(
        "kind", F.get(F.col("kinds"), F.col("pos0"))
    ).withColumn("stored", F.get(F.col("cells"), F.col("pos0")))


class CurrentSheets:
    """Lazily built frames over the current workbooks of one set of tables."""

    def __init__(self, t: Tables):
        self.t = t
        self.rows = current_rows(t)
        self.headers = key_headers(self.rows)

    def data(self) -> DataFrame:
        return data_rows(self.rows, self.headers)

    def assets(self) -> DataFrame:
        return asset_rows(self.rows, self.headers)


# ---------------------------------------------------------------------------------------------
# The same frames stated in SQL (DuckDB dialect), for checking the reports built on them.
# Deduplication only ever appends "_<digits>", so the first header cell that cleans to
# asset_id, status or service_point keeps that exact name, and SQL can find those columns
# without the sequential naming rule.

_SQL_WS = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_render(v: str, k: str, ds: str) -> str:
    """SQL text rendering stored value ``v`` of kind ``k`` in date system ``ds``."""
    ms = f"CAST(round(TRY_CAST({v} AS DECIMAL(38,12)) * 86400000) AS BIGINT)"
    base = f"(CASE WHEN {ds} = 1904 THEN TIMESTAMP '1904-01-01' ELSE TIMESTAMP '1899-12-30' END)"
    date = (
        f"strftime({base} + to_milliseconds({ms}), '%Y-%m-%d %H:%M:%S')"
        f" || CASE WHEN {ms} % 1000 <> 0 THEN '.' || lpad(CAST({ms} % 1000 AS VARCHAR), 3, '0') ELSE '' END"
    )
    return (
        f"(CASE WHEN {k} IS NULL THEN NULL"
        f" WHEN {k} = 'b' THEN CASE {v} WHEN '1' THEN 'true' WHEN '0' THEN 'false' ELSE {v} END"
        f" WHEN {k} = 'date' THEN {date} ELSE {v} END)"
    )


def sql_clean(x: str) -> str:
    """SQL text cleaning a header cell into a column name (before deduplication)."""
    stripped = f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"
    lowered = f"lower(regexp_replace({stripped}, '[^\\p{{L}}\\p{{N}}_]', '_', 'g'))"
    return f"(CASE WHEN {x} IS NULL OR {lowered} = '' THEN 'col' ELSE {lowered} END)"


def sql_position(*names: str) -> str:
    """SQL text: 1-based position of the first header cell (``h_cells``/``h_kinds``) that
    cleans to one of ``names``."""
    cell = sql_clean(sql_render("h_cells[i]", "h_kinds[i]", "date_system"))
    listed = ", ".join(f"'{n}'" for n in names)
    return f"list_filter(range(1, len(h_cells) + 1), lambda i: {cell} IN ({listed}))[1]"


def sql_unique_names(source: str, keys: str) -> str:
    """SQL text of a recursive CTE ``deduped`` giving each (``keys``, position, name) row of
    ``source`` its unique column_name: the name if free, else name_k with the smallest free k."""
    taken = "['source_file_name', 'sheet_name', 'ingestion_timestamp']"
    key_join = " AND ".join(f"n.{k.strip()} = d.{k.strip()}" for k in keys.split(","))
    pick = (
        "CASE WHEN NOT list_contains(d.taken, n.name) THEN n.name ELSE n.name || '_' || "
        "CAST(list_filter(range(1, len(d.taken) + 2), lambda k: NOT list_contains(d.taken, n.name || '_' || CAST(k AS VARCHAR)))[1] AS VARCHAR) END"
    )
    return f"""
deduped AS (
  WITH RECURSIVE d({keys}, position, name, column_name, taken) AS (
    SELECT DISTINCT {keys}, 0, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), {taken} FROM {source}
    UNION ALL
    SELECT {", ".join("n." + k.strip() for k in keys.split(","))}, n.position, n.name, {pick}, list_append(d.taken, {pick})
    FROM d JOIN {source} n ON {key_join} AND n.position = d.position + 1)
  SELECT * EXCLUDE (taken) FROM d WHERE position > 0)
"""


def sql_key_cte(uploads: str) -> str:
    """SQL text of the key-header CTEs over the uploads chosen by the CTE text ``uploads``
    (``cur``: path, upload_id, version, date_system)."""
    return uploads + KEY_CTE_BODY


KEY_CTE_BODY = """,
crow AS (
  SELECT r.upload_id, r.sheet_name, r.row_index, r.cells, r.kinds, c.path, c.version, c.date_system
  FROM sheet_rows r JOIN cur c USING (upload_id)),
keyrow AS (
  SELECT upload_id, sheet_name, min(row_index) AS header_row FROM crow
  WHERE len(list_filter(range(1, len(cells) + 1), lambda i: """ + sql_clean(sql_render("cells[i]", "kinds[i]", "date_system")) + """ = 'asset_id')) > 0
  GROUP BY 1, 2),
keyhead AS (
  SELECT k.upload_id, k.sheet_name, k.header_row, c.path, c.version, c.date_system, c.cells AS h_cells, c.kinds AS h_kinds
  FROM keyrow k JOIN crow c ON c.upload_id = k.upload_id AND c.sheet_name = k.sheet_name AND c.row_index = k.header_row),
keyed AS (
  SELECT *, """ + sql_position("asset_id") + """ AS id_pos FROM keyhead),
datarow AS (
  SELECT c.*, k.header_row, k.id_pos, k.h_cells, k.h_kinds
  FROM crow c JOIN keyed k ON c.upload_id = k.upload_id AND c.sheet_name = k.sheet_name AND c.row_index > k.header_row),
assetrow AS (
  SELECT *, """ + sql_render("cells[id_pos]", "kinds[id_pos]", "date_system") + """ AS asset_id
  FROM datarow WHERE """ + sql_render("cells[id_pos]", "kinds[id_pos]", "date_system") + """ IS NOT NULL)
"""

LATEST_UPLOADS_CTE = """
cur AS (
  SELECT path, arg_max(upload_id, version) AS upload_id, max(version) AS version, arg_max(date_system, version) AS date_system
  FROM (SELECT DISTINCT upload_id, path, version, date_system FROM workbook_uploads) GROUP BY path)"""

ALL_UPLOADS_CTE = """
cur AS (SELECT DISTINCT upload_id, path, version, date_system FROM workbook_uploads)"""

CURRENT_KEY_CTE = sql_key_cte(LATEST_UPLOADS_CTE)


def sql_named_values_cte(uploads: str) -> str:
    """Key-header CTEs plus ``deduped`` header names and ``cvalues``: every data row value with
    its column name, rendered value, stored value and kind."""
    name = sql_clean(sql_render("k.h_cells[g.position]", "k.h_kinds[g.position]", "k.date_system"))
    value = sql_render("d.cells[n.position]", "d.kinds[n.position]", "d.date_system")
    return sql_key_cte(uploads) + """,
hpos AS (
  SELECT k.upload_id, k.sheet_name, g.position, """ + name + """ AS name
  FROM keyhead k, LATERAL (SELECT unnest(range(1, len(k.h_cells) + 1)) AS position) g),
""" + sql_unique_names("hpos", "upload_id, sheet_name") + """,
cvalues AS (
  SELECT d.upload_id, d.sheet_name, d.path, d.row_index, n.position, n.column_name,
         """ + value + """ AS value, d.kinds[n.position] AS kind, d.cells[n.position] AS stored
  FROM datarow d JOIN deduped n USING (upload_id, sheet_name))
"""

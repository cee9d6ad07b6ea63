"""Sheet-level reports: rendered cells, sheet shapes, errors, drafts, drift and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions.cells import render_cell
from sheetlake.functions.naming import folder_name
from sheetlake.functions.sheets import declared_columns, has_value
from sheetlake.plans.current import ALL_UPLOADS_CTE, CURRENT_KEY_CTE, LATEST_UPLOADS_CTE, SHEET_KEY, sql_named_values_cte, CurrentSheets, all_rows, data_rows, key_headers
from sheetlake.plans.uploads import current_uploads, distinct_uploads
from sheetlake.sources.tables import Tables


def render_cells_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell of every sheet as the text landing keeps (one row per position)."""
    t = Tables(spark, root)
    systems = distinct_uploads(t.workbook_uploads.select("upload_id", "date_system"))
    rows = t.sheet_rows.join(systems, "upload_id", "left")
    cells = rows.select(
        "upload_id", "sheet_name", "row_index", "date_system", "kinds",
        F.posexplode("cells").alias("pos0", "value"),
    )
    return cells.select(
        "upload_id", "sheet_name", "row_index", (F.col("pos0") + 1).cast("int").alias("position"),
        render_cell(F.col("value"), F.get(F.col("kinds"), F.col("pos0")), F.col("date_system")).alias("text"),
    )


RENDER_CELLS_SQL = """
WITH u AS (SELECT DISTINCT upload_id, date_system FROM workbook_uploads),
c AS (
  SELECT r.upload_id, r.sheet_name, r.row_index, u.date_system, g.i AS position,
         r.cells[g.i] AS v, r.kinds[g.i] AS k
  FROM sheet_rows r LEFT JOIN u USING (upload_id),
       LATERAL (SELECT unnest(range(1, len(r.cells) + 1)) AS i) g),
d AS (
  SELECT *, CAST(round(TRY_CAST(v AS DECIMAL(38,12)) * 86400000) AS BIGINT) AS ms FROM c)
SELECT upload_id, sheet_name, row_index, position,
  CASE WHEN k IS NULL THEN NULL
       WHEN k = 'b' THEN CASE v WHEN '1' THEN 'true' WHEN '0' THEN 'false' ELSE v END
       WHEN k = 'date' THEN
         strftime((CASE WHEN date_system = 1904 THEN TIMESTAMP '1904-01-01' ELSE TIMESTAMP '1899-12-30' END)
                  + to_milliseconds(ms), '%Y-%m-%d %H:%M:%S')
         || CASE WHEN ms % 1000 <> 0 THEN '.' || lpad(CAST(ms % 1000 AS VARCHAR), 3, '0') ELSE '' END
       ELSE v END AS text
FROM d
"""


def sheet_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape of every sheet: rows, blank rows, row span, gaps, widest row, declared columns."""
    t = Tables(spark, root)
    stats = t.sheet_rows.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~has_value(F.col("cells")), 1)).alias("n_blank"),
        F.min("row_index").alias("first_row_index"),
        F.max("row_index").alias("last_row_index"),
        F.max(F.size("cells")).alias("max_cells"),
    )
    s = t.workbook_sheets.join(stats, SHEET_KEY, "left")
    return s.select(
        "upload_id", "sheet_pos", "sheet_name",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_blank"), F.lit(0)).cast("long").alias("n_blank"),
        "first_row_index", "last_row_index",
        F.coalesce(F.col("last_row_index") - F.col("first_row_index") + 1 - F.col("n_rows"), F.lit(0)).cast("long").alias("n_gaps"),
        F.col("max_cells").cast("int").alias("max_cells"),
        declared_columns(F.col("dimension")).alias("declared_columns"),
    )


SHEET_PROFILE_SQL = """
WITH st AS (
  SELECT upload_id, sheet_name, count(*) AS n_rows,
         count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) = 0) AS n_blank,
         min(row_index) AS first_row_index, max(row_index) AS last_row_index, max(len(cells)) AS max_cells
  FROM sheet_rows GROUP BY 1, 2),
dim AS (
  SELECT *, upper(regexp_extract(dimension, '([A-Za-z]+)[0-9]*$', 1)) AS letters FROM workbook_sheets)
SELECT d.upload_id, d.sheet_pos, d.sheet_name,
       coalesce(st.n_rows, 0) AS n_rows, coalesce(st.n_blank, 0) AS n_blank,
       st.first_row_index, st.last_row_index,
       coalesce(st.last_row_index - st.first_row_index + 1 - st.n_rows, 0) AS n_gaps,
       st.max_cells,
       CASE WHEN d.dimension IS NULL OR d.letters = '' THEN NULL ELSE
         CAST(list_reduce(list_transform(string_split(d.letters, ''), lambda ch: ascii(ch) - 64), lambda a, b: a * 26 + b) AS INTEGER) END
         AS declared_columns
FROM dim d LEFT JOIN st USING (upload_id, sheet_name)
"""


def error_cells(spark: SparkSession, root: str) -> DataFrame:
    """Error values and formulas without a cached value in the current workbooks."""
    t = Tables(spark, root)
    cur = current_uploads(t.workbook_uploads.select("upload_id", "path", "version")).select("upload_id")
    rows = t.sheet_rows.join(cur, "upload_id", "left_semi").where(
        F.exists("kinds", lambda k: (k == "e") | (k == "f"))
    )
    cells = rows.select("upload_id", "sheet_name", "row_index", "cells", F.posexplode("kinds").alias("pos0", "kind"))
    value = F.get(F.col("cells"), F.col("pos0"))
    return cells.where((F.col("kind") == "e") | ((F.col("kind") == "f") & value.isNull())).select(
        "upload_id", "sheet_name", "row_index", (F.col("pos0") + 1).cast("int").alias("position"), "kind", value.alias("value")
    )


ERROR_CELLS_SQL = """
WITH cur AS (SELECT arg_max(upload_id, version) AS upload_id FROM workbook_uploads GROUP BY path),
c AS (
  SELECT r.upload_id, r.sheet_name, r.row_index, g.i AS position, r.kinds[g.i] AS kind, r.cells[g.i] AS value
  FROM sheet_rows r JOIN cur USING (upload_id),
       LATERAL (SELECT unnest(range(1, len(r.kinds) + 1)) AS i) g)
SELECT * FROM c WHERE kind = 'e' OR (kind = 'f' AND value IS NULL)
"""


def class_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Current sheets whose name is a spelling variant of an asset class code."""
    t = Tables(spark, root)
    cur = current_uploads(t.workbook_uploads.select("upload_id", "path", "version")).select("upload_id")
    sheets = t.workbook_sheets.join(cur, "upload_id", "left_semi").select("upload_id", "sheet_name")
    codes = F.broadcast(t.asset_classes.select("class_code"))
    variant = F.upper(F.regexp_replace(F.col("sheet_name"), "[ -]", "_"))
    exact = codes.select(F.col("class_code").alias("sheet_name"))
    return (
        sheets.join(exact, "sheet_name", "left_anti")
        .join(codes, variant == F.col("class_code"))
        .select("upload_id", "sheet_name", "class_code")
    )


CLASS_NAME_VARIANTS_SQL = """
WITH cur AS (SELECT arg_max(upload_id, version) AS upload_id FROM workbook_uploads GROUP BY path)
SELECT s.upload_id, s.sheet_name, c.class_code
FROM workbook_sheets s JOIN cur USING (upload_id)
JOIN asset_classes c ON upper(regexp_replace(s.sheet_name, '[ -]', '_', 'g')) = c.class_code
WHERE s.sheet_name NOT IN (SELECT class_code FROM asset_classes)
"""


def draft_manifest_entries(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries proposed for current sheets with an asset-id header that no entry names."""
    t = Tables(spark, root)
    cs = CurrentSheets(t)
    nxt = data_rows(cs.rows, cs.headers).groupBy(*SHEET_KEY).agg(F.min("row_index").alias("data_start_row_index"))
    named = t.manifest_entries.select(F.col("input_path").alias("path"), "sheet_name").where(
        F.col("path").isNotNull() & F.col("sheet_name").isNotNull()
    ).distinct()
    return (
        cs.headers.join(nxt, SHEET_KEY)
        .join(named, ["path", "sheet_name"], "left_anti")
        .select(
            "path", "sheet_name", F.col("header_row").alias("header_row_index"),
            F.col("data_start_row_index").cast("int"), folder_name(F.col("sheet_name")).alias("folder"),
        )
    )


DRAFT_MANIFEST_ENTRIES_SQL = "WITH " + CURRENT_KEY_CTE + """
SELECT k.path, k.sheet_name, k.header_row AS header_row_index, min(d.row_index) AS data_start_row_index,
       regexp_replace(k.sheet_name, '[^A-Za-z0-9_]', '_', 'g') AS folder
FROM keyed k JOIN datarow d USING (upload_id, sheet_name)
WHERE NOT EXISTS (SELECT 1 FROM manifest_entries m WHERE m.input_path = k.path AND m.sheet_name = k.sheet_name)
GROUP BY 1, 2, 3
"""


def ragged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows after a current sheet's key header holding a value beyond the header width."""
    t = Tables(spark, root)
    cs = CurrentSheets(t)
    dims = t.workbook_sheets.groupBy(*SHEET_KEY).agg(F.max(declared_columns(F.col("dimension"))).alias("declared"))
    rows = data_rows(cs.rows, cs.headers).join(dims, SHEET_KEY, "left")
    width = F.greatest(F.col("n_header_cells"), F.coalesce(F.col("declared"), F.lit(0)))
    rows = rows.withColumn("width", width)
    extra = F.filter(
        F.transform(F.col("cells"), lambda v, i: F.when(v.isNotNull() & (i + 1 > F.col("width")), i + 1)),
        lambda p: p.isNotNull(),
    )
    return rows.withColumn("extra", extra).where(F.size("extra") > 0).select(
        *SHEET_KEY, "row_index", F.size("cells").alias("n_cells"), F.array_min("extra").alias("first_extra"),
        F.col("width").cast("int").alias("width"),
    )


RAGGED_ROWS_SQL = "WITH " + CURRENT_KEY_CTE + """,
dims AS (
  SELECT upload_id, sheet_name,
         max(CASE WHEN dimension IS NULL OR upper(regexp_extract(dimension, '([A-Za-z]+)[0-9]*$', 1)) = '' THEN NULL ELSE
             list_reduce(list_transform(string_split(upper(regexp_extract(dimension, '([A-Za-z]+)[0-9]*$', 1)), ''),
                                        lambda ch: ascii(ch) - 64), lambda a, b: a * 26 + b) END) AS declared
  FROM workbook_sheets GROUP BY 1, 2),
w AS (
  SELECT d.*, greatest(len(d.h_cells), coalesce(m.declared, 0)) AS width
  FROM datarow d LEFT JOIN dims m USING (upload_id, sheet_name)),
x AS (
  SELECT *, list_filter(range(1, len(cells) + 1), lambda i: i > width AND cells[i] IS NOT NULL) AS extra FROM w)
SELECT upload_id, sheet_name, row_index, len(cells) AS n_cells, extra[1] AS first_extra, CAST(width AS INTEGER) AS width
FROM x WHERE len(extra) > 0
"""


def duplicate_data_rows(spark: SparkSession, root: str) -> DataFrame:
    """Copy-pasted duplicate data rows (equal cells and kinds) inside each current sheet."""
    t = Tables(spark, root)
    cs = CurrentSheets(t)
    rows = data_rows(cs.rows, cs.headers).where(has_value(F.col("cells")))
    return (
        rows.groupBy(*SHEET_KEY, F.to_json("cells").alias("c"), F.to_json("kinds").alias("k"))
        .agg(
            F.min("row_index").alias("first_row_index"),
            F.count(F.lit(1)).alias("n_copies"),
            F.array_sort(F.collect_list("row_index")).alias("row_indexes"),
        )
        .where(F.col("n_copies") >= 2)
        .select(*SHEET_KEY, "first_row_index", "n_copies", "row_indexes")
    )


DUPLICATE_DATA_ROWS_SQL = "WITH " + CURRENT_KEY_CTE + """
SELECT upload_id, sheet_name, min(row_index) AS first_row_index, count(*) AS n_copies,
       list_sort(list(row_index)) AS row_indexes
FROM datarow WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
GROUP BY upload_id, sheet_name, to_json(cells), to_json(kinds) HAVING count(*) >= 2
"""


def schema_groups(spark: SparkSession, root: str) -> DataFrame:
    """Current sheets grouped by name and exact column list, to plan combined loads."""
    t = Tables(spark, root)
    cs = CurrentSheets(t)
    n_data = data_rows(cs.rows, cs.headers).groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (
        cs.headers.join(n_data, SHEET_KEY, "left")
        .groupBy("sheet_name", F.col("names").alias("columns"))
        .agg(F.count(F.lit(1)).alias("n_sheets"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_data_rows"))
    )


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Column names added or removed between consecutive uploads of the same path, per sheet."""
    t = Tables(spark, root)
    uploads = distinct_uploads(t.workbook_uploads.select("upload_id", "path", "version"))
    prev = uploads.select(
        "path", "version", F.lag("version").over(Window.partitionBy("path").orderBy("version")).alias("prev_version")
    )
    heads = key_headers(all_rows(t)).select("path", "version", "sheet_name", "names")
    cur = heads.join(prev, ["path", "version"]).where(F.col("prev_version").isNotNull())
    old = heads.select("path", F.col("version").alias("prev_version"), "sheet_name", F.col("names").alias("old_names"))
    pairs = cur.join(old, ["path", "prev_version", "sheet_name"])
    added = pairs.select(
        "path", "sheet_name", F.col("prev_version").alias("from_version"), F.col("version").alias("to_version"),
        F.explode(F.array_except("names", "old_names")).alias("column_name"), F.lit("added").alias("change"),
    )
    removed = pairs.select(
        "path", "sheet_name", F.col("prev_version").alias("from_version"), F.col("version").alias("to_version"),
        F.explode(F.array_except("old_names", "names")).alias("column_name"), F.lit("removed").alias("change"),
    )
    return added.unionByName(removed)


SCHEMA_GROUPS_SQL = "WITH " + sql_named_values_cte(LATEST_UPLOADS_CTE) + """,
cols AS (SELECT upload_id, sheet_name, list(column_name ORDER BY position) AS columns FROM deduped GROUP BY 1, 2),
n AS (SELECT upload_id, sheet_name, count(*) AS n FROM datarow GROUP BY 1, 2)
SELECT c.sheet_name, c.columns, count(*) AS n_sheets, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS n_data_rows
FROM cols c LEFT JOIN n USING (upload_id, sheet_name) GROUP BY 1, 2
"""

HEADER_DRIFT_SQL = "WITH " + sql_named_values_cte(ALL_UPLOADS_CTE) + """,
versions AS (
  SELECT path, version, lag(version) OVER (PARTITION BY path ORDER BY version) AS prev_version
  FROM (SELECT DISTINCT path, version FROM cur)),
sets AS (
  SELECT k.path, k.version, k.sheet_name, list(d.column_name) AS names
  FROM keyhead k JOIN deduped d USING (upload_id, sheet_name) GROUP BY 1, 2, 3),
pairs AS (
  SELECT n.path, n.sheet_name, v.prev_version AS from_version, n.version AS to_version, o.names AS old_names, n.names AS new_names
  FROM sets n JOIN versions v ON v.path = n.path AND v.version = n.version
  JOIN sets o ON o.path = n.path AND o.version = v.prev_version AND o.sheet_name = n.sheet_name)
SELECT path, sheet_name, from_version, to_version, unnest(list_filter(new_names, lambda x: NOT list_contains(old_names, x))) AS column_name, 'added' AS change FROM pairs
UNION ALL
SELECT path, sheet_name, from_version, to_version, unnest(list_filter(old_names, lambda x: NOT list_contains(new_names, x))), 'removed' FROM pairs
"""

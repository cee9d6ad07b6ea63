"""Copies among current workbooks: uploads that share identical sheets, directly or transitively.

Two latest uploads are linked when each holds a sheet of the same name with the same set of
stored rows (row number, cells, kinds; at least one row).  Sheets are first grouped by name,
row count and an order-free fingerprint (a sum of per-row 64-bit hashes, combined by partial
aggregation, so no sheet's rows are ever collected).  Each sheet is then checked exactly
against the smallest upload of its group by joining their rows, and linked to it only if
every row matches.  Star links to one representative keep the edge count linear in the
number of sheets; components of the links are the copy groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.graph import connected_components
from sheetlake.plans.uploads import current_uploads
from sheetlake.sources.tables import Tables

SHEET_KEY = ["upload_id", "sheet_name"]


def workbook_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Latest uploads in groups of two or more that share identical sheets (group id = smallest upload)."""
    t = Tables(spark, root)
    cur = current_uploads(t.workbook_uploads.select("upload_id", "path", "version")).select("upload_id")
    rows = t.sheet_rows.join(cur, "upload_id", "left_semi").select(
        *SHEET_KEY, "row_index", F.to_json("cells").alias("c"), F.to_json("kinds").alias("k")
    )
    row_hash = F.xxhash64("row_index", "c", "k")
    prints = rows.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("fp"),
    )
    rep = prints.groupBy("sheet_name", "n", "fp").agg(F.min("upload_id").alias("rep"))
    candidates = prints.join(rep, ["sheet_name", "n", "fp"]).where(F.col("upload_id") != F.col("rep"))
    mine = rows.join(candidates.select(*SHEET_KEY, "rep", "n"), SHEET_KEY)
    theirs = rows.select(
        F.col("upload_id").alias("rep"), "sheet_name", "row_index", F.col("c").alias("rc"), F.col("k").alias("rk")
    )
    matched = (
        mine.join(theirs, ["rep", "sheet_name", "row_index"])
        .where((F.col("c") == F.col("rc")) & (F.col("k") == F.col("rk")))
        .groupBy(*SHEET_KEY, "rep", "n")
        .agg(F.count(F.lit(1)).alias("m"))
        .where(F.col("m") == F.col("n"))
    )
    edges = matched.select(F.col("upload_id").alias("src"), F.col("rep").alias("dst")).distinct()
    comps = connected_components(edges).withColumnRenamed("vertex", "upload_id").withColumnRenamed("component", "group_id")
    sizes = comps.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))
    return comps.join(sizes, "group_id").where(F.col("n_members") >= 2).select("upload_id", "group_id", "n_members")


# The same groups stated in SQL (DuckDB dialect): sheets compared as whole sorted row lists,
# links between uploads, and components by a recursive walk over the links.
WORKBOOK_COPY_GROUPS_SQL = """
WITH RECURSIVE
cur AS (SELECT arg_max(upload_id, version) AS upload_id FROM workbook_uploads GROUP BY path),
sh AS (
  SELECT r.upload_id, r.sheet_name, list_sort(list(to_json([CAST(r.row_index AS VARCHAR), to_json(r.cells), to_json(r.kinds)]))) AS content
  FROM sheet_rows r JOIN cur USING (upload_id) GROUP BY 1, 2),
links AS (
  SELECT DISTINCT a.upload_id AS a, b.upload_id AS b
  FROM sh a JOIN sh b ON a.sheet_name = b.sheet_name AND a.content = b.content AND a.upload_id <> b.upload_id),
walk(start, node) AS (
  SELECT a, a FROM links
  UNION
  SELECT w.start, l.b FROM walk w JOIN links l ON l.a = w.node)
SELECT start AS upload_id, min(node) AS group_id, count(DISTINCT node) AS n_members
FROM walk GROUP BY start
"""

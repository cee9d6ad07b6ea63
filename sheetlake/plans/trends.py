"""The asset base over time: assets per class and status at the end of each month.

A workbook version is in effect from the month of its upload until a higher version of its path has
been uploaded.  The assets of a version are counted once, and the counts, not the assets, are then
repeated for every month in which it is in effect.  Versions replaced within their first month are
never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions.text import utc_date
from sheetlake.plans.current import ALL_UPLOADS_CTE, asset_rows, cell_of, key_headers, sql_key_cte, sql_position, sql_render, upload_rows
from sheetlake.plans.uploads import distinct_uploads
from sheetlake.sources.tables import Tables


def months_in_effect(uploads: DataFrame) -> DataFrame:
    """``uploads`` with ``first_month`` and ``last_month``, for those that are in effect at the end of a month."""
    dated = uploads.withColumn("first_month", F.trunc(utc_date(F.col("uploaded_at")), "month"))
    last = dated.agg(F.max("first_month").alias("end"))
    higher = Window.partitionBy("path").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    # One row with the last month; no higher version ends a month before its own upload's month.
    ended = dated.withColumn("replaced", F.add_months(F.min("first_month").over(higher), -1)).join(F.broadcast(last))
    return ended.withColumn("last_month", F.coalesce("replaced", "end")).where("first_month <= last_month").drop("replaced", "end")


def monthly_asset_counts(spark: SparkSession, root: str) -> DataFrame:
    """``month, class_code, status, n_assets, n_workbooks``: what was known at the end of each UTC month."""
    t = Tables(spark, root)
    uploads = months_in_effect(distinct_uploads(t.workbook_uploads.select("upload_id", "path", "version", "uploaded_at", "date_system")))
    # The class table is fixed and small (one row per asset class), so it is broadcast.
    classes = F.broadcast(t.asset_classes.select(F.col("class_code").alias("sheet_name")))
    rows = upload_rows(t, uploads).join(classes, "sheet_name", "left_semi")
    assets = asset_rows(rows, key_headers(rows)).withColumn("status", cell_of("status"))
    counts = assets.groupBy("upload_id", "sheet_name", "status").agg(F.count("*").alias("n"))
    months = uploads.select("upload_id", F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month"))
    # A path has one workbook a month, and a workbook one sheet of each name.
    return counts.join(months, "upload_id").groupBy("month", F.col("sheet_name").alias("class_code"), "status").agg(
        F.sum("n").alias("n_assets"), F.count("*").alias("n_workbooks")
    )


MONTHLY_ASSET_COUNTS_SQL = "WITH " + sql_key_cte(ALL_UPLOADS_CTE) + """,
classed AS (
  SELECT a.*, """ + sql_position("status") + """ AS status_pos FROM assetrow a WHERE a.sheet_name IN (SELECT class_code FROM asset_classes)),
statused AS (
  SELECT upload_id, sheet_name, CASE WHEN status_pos IS NULL THEN NULL ELSE """ + sql_render("cells[status_pos]", "kinds[status_pos]", "date_system") + """ END AS status
  FROM classed),
dated AS (SELECT DISTINCT upload_id, path, version, uploaded_at AT TIME ZONE 'UTC' AS uploaded FROM workbook_uploads),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(uploaded)), date_trunc('month', max(uploaded)), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated),
known AS (
  SELECT m.month, d.path, arg_max(d.upload_id, d.version) AS upload_id
  FROM months m JOIN dated d ON d.uploaded < m.month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT k.month, s.sheet_name AS class_code, s.status, count(*) AS n_assets, count(DISTINCT s.upload_id) AS n_workbooks
FROM known k JOIN statused s USING (upload_id) GROUP BY 1, 2, 3
"""

"""Asset analytics over the current workbooks: counts, networks, duplicates, references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.plans.current import CURRENT_KEY_CTE, SHEET_KEY, CurrentSheets, asset_rows, cell_of, sql_position, sql_render
from sheetlake.sources.tables import Tables


def class_assets(t: Tables) -> DataFrame:
    """Asset rows of current sheets named exactly as an asset class, with ``status``."""
    cs = CurrentSheets(t)
    # The class table is fixed and small (one row per asset class), so it is broadcast.
    classes = F.broadcast(t.asset_classes.select(F.col("class_code").alias("sheet_name"), "network", "voltage_level"))
    headers = cs.headers.join(classes.select("sheet_name"), "sheet_name", "left_semi")
    return asset_rows(cs.rows, headers).withColumn("status", cell_of("status")).join(classes, "sheet_name")


def asset_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current assets per asset class and status, statuses grouped exactly as stored."""
    a = class_assets(Tables(spark, root))
    return a.groupBy(F.col("sheet_name").alias("class_code"), "status").agg(F.count(F.lit(1)).alias("n_assets"))


def assets_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Current assets, sheets and workbooks per network and voltage level."""
    a = class_assets(Tables(spark, root))
    return a.groupBy("network", "voltage_level").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.count_distinct("upload_id", "sheet_name").alias("n_sheets"),
        F.count_distinct("upload_id").alias("n_workbooks"),
    )


def duplicate_asset_ids(spark: SparkSession, root: str) -> DataFrame:
    """Asset ids on two or more rows of one current sheet, with rows and whether they are identical."""
    cs = CurrentSheets(Tables(spark, root))
    a = cs.assets()
    return (
        a.groupBy(*SHEET_KEY, "asset_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_list("row_index")).alias("row_indexes"),
            (F.min(F.to_json("cells")) == F.max(F.to_json("cells"))).alias("identical"),
        )
        .where(F.col("n_rows") >= 2)
    )


def meter_orphan_service_points(spark: SparkSession, root: str) -> DataFrame:
    """Meters whose service point reference matches no service point of the same workbook."""
    t = Tables(spark, root)
    cs = CurrentSheets(t)
    both = (
        t.workbook_sheets.where(F.col("sheet_name").isin("AST_METER", "AST_SERVICE_POINT"))
        .groupBy("upload_id")
        .agg(F.count_distinct("sheet_name").alias("n"))
        .where(F.col("n") == 2)
        .select("upload_id")
    )
    headers = cs.headers.join(both, "upload_id", "left_semi")
    meters = asset_rows(cs.rows.where(F.col("sheet_name") == "AST_METER"), headers.where(F.col("sheet_name") == "AST_METER"))
    ref_pos = F.array_min(
        F.filter(
            F.transform(F.col("names"), lambda n, i: F.when(n.isin("service_point", "service_point_id"), i + 1)),
            lambda p: p.isNotNull(),
        )
    )
    meters = meters.withColumn("ref_pos", ref_pos)
    from sheetlake.functions.cells import render_cell

    ref = F.when(
        F.col("ref_pos").isNotNull(),
        render_cell(F.get(F.col("cells"), F.col("ref_pos") - 1), F.get(F.col("kinds"), F.col("ref_pos") - 1), F.col("date_system")),
    )
    meters = meters.withColumn("service_point", ref).where(F.col("service_point").isNotNull())
    points = asset_rows(
        cs.rows.where(F.col("sheet_name") == "AST_SERVICE_POINT"), headers.where(F.col("sheet_name") == "AST_SERVICE_POINT")
    ).select("upload_id", F.col("asset_id").alias("service_point"))
    return meters.join(points, ["upload_id", "service_point"], "left_anti").select(
        "upload_id", "row_index", F.col("asset_id").alias("meter_asset_id"), "service_point"
    )


_CLASS_ASSETS_CTE = "WITH " + CURRENT_KEY_CTE + """,
classed AS (
  SELECT a.*, c.network, c.voltage_level, """ + sql_position("status") + """ AS status_pos
  FROM assetrow a JOIN asset_classes c ON c.class_code = a.sheet_name),
statused AS (
  SELECT *, CASE WHEN status_pos IS NULL THEN NULL ELSE """ + sql_render("cells[status_pos]", "kinds[status_pos]", "date_system") + """ END AS status
  FROM classed)
"""

ASSET_STATUS_COUNTS_SQL = _CLASS_ASSETS_CTE + """
SELECT sheet_name AS class_code, status, count(*) AS n_assets FROM statused GROUP BY 1, 2
"""

ASSETS_BY_NETWORK_SQL = _CLASS_ASSETS_CTE + """
SELECT network, voltage_level, count(*) AS n_assets,
       count(DISTINCT (upload_id, sheet_name)) AS n_sheets, count(DISTINCT upload_id) AS n_workbooks
FROM statused GROUP BY 1, 2
"""

DUPLICATE_ASSET_IDS_SQL = "WITH " + CURRENT_KEY_CTE + """
SELECT upload_id, sheet_name, asset_id, count(*) AS n_rows, list_sort(list(row_index)) AS row_indexes,
       count(DISTINCT to_json(cells)) = 1 AS identical
FROM assetrow GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

METER_ORPHAN_SERVICE_POINTS_SQL = "WITH " + CURRENT_KEY_CTE + """,
both_sheets AS (
  SELECT upload_id FROM workbook_sheets WHERE sheet_name IN ('AST_METER', 'AST_SERVICE_POINT')
  GROUP BY upload_id HAVING count(DISTINCT sheet_name) = 2),
meters AS (
  SELECT a.*, """ + sql_position("service_point", "service_point_id") + """ AS ref_pos
  FROM assetrow a WHERE a.sheet_name = 'AST_METER' AND a.upload_id IN (SELECT upload_id FROM both_sheets)),
refs AS (
  SELECT upload_id, row_index, asset_id AS meter_asset_id,
         CASE WHEN ref_pos IS NULL THEN NULL ELSE """ + sql_render("cells[ref_pos]", "kinds[ref_pos]", "date_system") + """ END AS service_point
  FROM meters),
points AS (SELECT upload_id, asset_id FROM assetrow WHERE sheet_name = 'AST_SERVICE_POINT')
SELECT r.* FROM refs r
WHERE r.service_point IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM points p WHERE p.upload_id = r.upload_id AND p.asset_id = r.service_point)
"""

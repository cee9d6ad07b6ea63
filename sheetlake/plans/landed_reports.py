"""Reports on the tables that landing runs write: their columns over time, and the assets in them.

Both run every manifest with forced reloads, so later entries replace the tables of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.plans.current import KEY_COLUMN, sql_render
from sheetlake.plans.landing import LandingRun, run_landing, staged_rows
from sheetlake.plans.statements import header_cells_cte
from sheetlake.session import scratch_dir

#: Names that the feeder column has in landed tables; the last comes from a header "Feeder #".
FEEDER_COLUMNS = ("feeder", "feeder_id", "feeder__")


def schema_log(run: LandingRun) -> DataFrame:
    """``root, folder, write_no, manifest_id, entry_no, column_names, added, removed`` of every write of ``run``.

    ``added`` and ``removed`` compare a table with the one written to its folder before; they are null for
    the first.
    """
    writes = Window.partitionBy("root", "folder").orderBy("run_pos")
    log = run.report.where("status = 'written'").withColumn("before", F.lag("names").over(writes))
    return log.select(
        "root", "folder", F.row_number().over(writes).alias("write_no"), "manifest_id", "entry_no", F.col("names").alias("column_names"),
        F.array_sort(F.array_except("names", "before")).alias("added"), F.array_sort(F.array_except("before", "names")).alias("removed"),
    )


def landed_schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Reload every manifest and list the columns of each table written, write after write."""
    return schema_log(run_landing(spark, root, landing_base=scratch_dir(spark, "landing"), force=True))


def first_position(*names: str):
    """0-based position of the first of a table's ``names`` that is one of these."""
    places = F.transform("names", lambda name, i: F.when(name.isin(*names), i))
    return F.array_min(places)


def asset_counts_by_feeder(spark: SparkSession, root: str) -> DataFrame:
    """Count the assets in the landed tables per feeder and status, each sheet once."""
    run = run_landing(spark, root, landing_base=scratch_dir(spark, "landing"), force=True)
    if run.staging is None:
        return spark.createDataFrame([], "feeder string, status string, n_assets bigint")
    tables = run.report.where("status = 'written' and is_final").where(F.array_contains("names", KEY_COLUMN))
    latest = Window.partitionBy("input_path", "sheet_name").orderBy(F.desc("run_pos"))
    places = {"id_at": first_position(KEY_COLUMN), "feeder_at": first_position(*FEEDER_COLUMNS), "status_at": first_position("status")}
    tables = tables.withColumn("no", F.row_number().over(latest)).where("no = 1").select("land_id", *[p.alias(name) for name, p in places.items()])
    rows = staged_rows(spark, run.staging).join(tables, "land_id").where(F.get("values", F.col("id_at")).isNotNull())
    return rows.groupBy(F.get("values", F.col("feeder_at")).alias("feeder"), F.get("values", F.col("status_at")).alias("status")).agg(F.count("*").alias("n_assets"))


LANDED_SCHEMA_EVOLUTION_SQL = header_cells_cte() + """,
writes AS (
  SELECT o.root, o.folder, row_number() OVER w AS write_no, o.manifest_id, o.entry_no, n.names, lag(n.names) OVER w AS before
  FROM outcomes o
  JOIN (SELECT manifest_id, entry_no, list(column_name ORDER BY position) AS names FROM deduped GROUP BY 1, 2) n USING (manifest_id, entry_no)
  WHERE o.own_status = 'written'
  WINDOW w AS (PARTITION BY o.root, o.folder ORDER BY o.submitted_at, o.manifest_id, o.entry_no))
SELECT root, folder, write_no, manifest_id, entry_no, names AS column_names,
       CASE WHEN before IS NOT NULL THEN list_sort(list_filter(names, lambda x: NOT list_contains(before, x))) END AS added,
       CASE WHEN before IS NOT NULL THEN list_sort(list_filter(before, lambda x: NOT list_contains(names, x))) END AS removed
FROM writes
"""

ASSET_COUNTS_BY_FEEDER_SQL = header_cells_cte() + f""",
final AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.input_path, o.sheet_name ORDER BY o.submitted_at DESC, o.manifest_id DESC, o.entry_no DESC) AS no
  FROM outcomes o
  WHERE o.own_status = 'written' AND (o.submitted_at, o.manifest_id, o.entry_no) = o.last_written
    AND EXISTS (SELECT 1 FROM deduped d WHERE d.manifest_id = o.manifest_id AND d.entry_no = o.entry_no AND d.column_name = 'asset_id')),
places AS (
  SELECT d.manifest_id, d.entry_no, min(d.position) FILTER (d.column_name = 'asset_id') AS id_at,
         min(d.position) FILTER (d.column_name IN ('feeder', 'feeder_id', 'feeder__')) AS feeder_at, min(d.position) FILTER (d.column_name = 'status') AS status_at
  FROM deduped d JOIN final f ON f.manifest_id = d.manifest_id AND f.entry_no = d.entry_no AND f.no = 1 GROUP BY 1, 2),
cells AS (
  SELECT {", ".join(sql_render(f"s.cells[p.{at}]", f"s.kinds[p.{at}]", "h.date_system") + " AS " + name for at, name in (("id_at", "asset_id"), ("feeder_at", "feeder"), ("status_at", "status")))}
  FROM places p JOIN shaped h USING (manifest_id, entry_no)
  JOIN sheet_rows s ON s.upload_id = h.upload_id AND s.sheet_name = h.sheet_name AND s.row_index > h.header_row AND s.row_index >= h.data_start_row_index)
SELECT feeder, status, count(*) AS n_assets FROM cells WHERE asset_id IS NOT NULL GROUP BY 1, 2
"""

"""The landing run: decide every manifest entry's outcome, then land the written ones.

Outcome of an entry, in run order (manifests by ``(submitted_at, manifest_id)``, entries by
``entry_no``):

* ``invalid``   its manifest lacks a key somewhere;
* ``skipped``   its ``(root, folder)`` is already landed, or an earlier entry of this run
  was written there (if that write fails, the next entry that can be written is);
* ``failed``    no upload of ``input_path`` by ``submitted_at``, no sheet of that name in the
  version read, or a data row with a value beyond the width;
* ``too_short`` no header row or no data row;
* ``written``   otherwise: the folder ``<root>/<folder>`` is replaced by one Parquet data
  file holding one text column per header position, then ``source_file_name``,
  ``sheet_name`` and ``ingestion_timestamp``.

All outcomes are decided by one Spark plan before anything is written.  The rows of the
written entries then go once through a staging table in the run's scratch folder, partitioned by
column names.  One job writes all tables, and each table's files are then moved to its folder.  (In file
systems that only Spark can write to, it is one job for all tables with the same columns.)  Only entry-level rows (outcomes, header names) reach the
driver, never cell data.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlake.functions.cells import render_cell
from sheetlake.functions.naming import LINEAGE_COLUMNS, strip_one_slash
from sheetlake.operators.sink import file_system, hadoop_path, qualified, replace_folder, write_tables
from sheetlake.operators.table_files import can_write, write_all_tables
from sheetlake.plans.headers import ENTRY_KEY, entry_checks, entry_headers, resolved_entries
from sheetlake.plans.current import sql_render
from sheetlake.plans.statements import OUTCOMES_CTE, header_cells_cte
from sheetlake.session import scratch_dir
from sheetlake.sources.listing import complete_folders, landed_folders, list_landing_roots
from sheetlake.sources.tables import Tables

RUN_ORDER = ["submitted_at", "manifest_id", "entry_no"]

#: Rows that one task writes when tables are landed together; a single table can have more.
ROWS_PER_TASK = 100_000

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("entry_no", T.IntegerType()),
        T.StructField("folder", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def physical_root(root: str, landing_base: str | None) -> str:
    """Where a landing root lives: itself, or mirrored below ``landing_base`` (for dry runs)."""
    if landing_base is None:
        return root
    return landing_base.rstrip("/") + "/" + re.sub(r"[:]", "_", root.replace("://", "/", 1)).strip("/")


def _settled(e: DataFrame, force: bool) -> DataFrame:
    """Add ``status``, ``is_final``, ``n_rows`` and ``error`` to entries that know their own outcome.

    ``own_status`` is what an entry would come to if nothing else were written to its folder.  Run
    order is compared only within a landing folder, so no step ever sees all entries.
    """
    target = Window.partitionBy("root", "folder")
    is_written = F.col("own_status") == "written"
    if force:
        status = F.col("own_status")
        last_written = F.max(F.when(is_written, F.col("run_pos"))).over(target)
        is_final = F.when(is_written, F.col("run_pos") == last_written)
    else:
        first_written = F.min(F.when(is_written, F.col("run_pos"))).over(target)
        taken = F.col("was_landed") | F.coalesce(F.col("run_pos") > first_written, F.lit(False))
        status = F.when((F.col("own_status") != "invalid") & taken, "skipped").otherwise(F.col("own_status"))
        is_final = F.when(status == "written", F.lit(True))
    return e.select("*", status.alias("status"), is_final.alias("is_final")).select(
        "*",
        F.when(F.col("status") == "written", F.col("n_data_rows")).cast("long").alias("n_rows"),
        F.when(F.col("status").isin("failed", "invalid"), F.col("own_error")).alias("error"),
    )


def entry_outcomes(t: Tables, landed: DataFrame | None, force: bool = False) -> tuple[DataFrame, DataFrame]:
    """(outcomes, headers).  ``landed`` is a listing of objects; ``force`` ignores it and lets later
    entries of a folder replace earlier ones.  Sheets of entries that have landed are not read."""
    entries = resolved_entries(t)
    if landed is None or force:
        entries = entries.withColumn("was_landed", F.lit(False))
    else:
        done = landed_folders(landed).where("landed").select(F.col("output_path").alias("root"), "folder", F.lit(True).alias("is_there"))
        entries = entries.join(done, ["root", "folder"], "left").withColumn("was_landed", F.coalesce("is_there", F.lit(False))).drop("is_there")
    readable = entries.where(F.col("manifest_valid") & F.col("has_sheet") & ~F.col("was_landed"))
    headers = entry_headers(t, readable)
    checks = entry_checks(t, headers)

    e = (
        entries.join(headers.select(*ENTRY_KEY, "header_row", "width"), ENTRY_KEY, "left")
        .join(checks, ENTRY_KEY, "left")
    )
    own = (
        F.when(~F.col("manifest_valid"), "invalid")
        .when(F.col("upload_id").isNull(), "failed")
        .when(~F.col("has_sheet"), "failed")
        .when(F.col("header_row").isNull() | F.col("n_data_rows").isNull(), "too_short")
        .when(F.col("ragged"), "failed")
        .otherwise("written")
    )
    error = (
        F.when(~F.col("manifest_valid"), "manifest lacks a required key")
        .when(F.col("upload_id").isNull(), F.lit("no upload of input_path by submitted_at"))
        .when(~F.col("has_sheet"), F.lit("no sheet of that name in the workbook"))
        .when(F.col("header_row").isNull(), F.lit("no header row"))
        .when(F.col("n_data_rows").isNull(), F.lit("no data row"))
        .when(F.col("ragged"), F.lit("a data row holds a value beyond the header width"))
    )
    e = e.select(
        *ENTRY_KEY, "root", "folder", "sheet_name", "input_path", "upload_id", "version", "date_system", F.struct(*RUN_ORDER).alias("run_pos"),
        "header_row", "data_start_row_index", "width", "n_data_rows", "was_landed", own.alias("own_status"), error.alias("own_error"),
    )
    return _settled(e, force), headers


@dataclass
class LandingRun:
    """Result of a landing run: the per-entry report and where things were written."""

    report: DataFrame
    outcomes: DataFrame
    staging: str | None
    targets: dict
    landing_base: str | None


def stage_rows(spark: SparkSession, t: Tables, written: DataFrame, staging: str) -> None:
    """Write the rendered data rows of all written entries once, partitioned by ``layout``, their column names.

    Rendering happens here, in one job for all tables, so that writing the tables themselves is a plain
    projection of ``values[i]`` with little code to generate."""
    w = written.select(
        "land_id", "upload_id", "sheet_name", "header_row", "data_start_row_index", "width", "date_system",
        F.col("input_path").alias("from_file"), layout_of(F.col("names")).alias("layout"),
    )
    rows = t.sheet_rows.select("upload_id", "sheet_name", "row_index", "cells", "kinds").join(w, ["upload_id", "sheet_name"]).where(
        (F.col("row_index") > F.col("header_row")) & (F.col("row_index") >= F.col("data_start_row_index"))
    )
    values = F.transform(
        F.sequence(F.lit(1), F.col("width")),
        lambda i: render_cell(F.get(F.col("cells"), i - 1), F.get(F.col("kinds"), i - 1), F.col("date_system")),
    )
    rows = rows.select("land_id", "row_index", values.alias("values"), "from_file", F.col("sheet_name").alias("from_sheet"), "layout")
    rows.hint("rebalance", "layout").write.mode("append").partitionBy("layout").parquet(staging)


STAGED = "land_id string, row_index int, values array<string>, from_file string, from_sheet string"


def layout_of(names: Column) -> Column:
    """A key that tables share if they have the same columns in the same order."""
    return F.sha2(F.to_json(names), 256)


def staged_rows(spark: SparkSession, staging: str) -> DataFrame:
    """``land_id, row_index, values`` of all staged tables."""
    return spark.read.schema(f"{STAGED}, layout string").parquet(staging).select("land_id", "row_index", "values")


def land_staged(spark: SparkSession, files: str, job: dict, success_marker: bool = False, summary: bool = True) -> str | None:
    """Put the written ``files`` of one table into its folder; returns what went wrong, if anything."""
    try:
        replace_folder(spark, files, job["target"], success_marker, summary)
        return None
    except Exception as exc:  # one failing table must not stop the others
        return _message(exc)


def _message(exc: Exception) -> str:
    return f"{type(exc).__name__}: {(str(exc).splitlines() or [''])[0][:300]}"


def land_tables(spark: SparkSession, staging: str, jobs: list[dict], rows: Column | None = None, rows_per_file: int | None = None, parallelism: int | None = None) -> dict[str, str]:
    """Land staged tables, each in its ``target`` folder; returns the errors by ``land_id``.

    A job has ``land_id, layout, names, n_rows, target``.  All tables are written together, or those with the same
    columns where only Spark can write, then each is moved to its folder.  Those for the same folder replace each other in the order given.
    ``rows`` chooses which rows are landed.
    """
    if parallelism is None:
        parallelism = max(4, min(64, spark.sparkContext.defaultParallelism))
    scratch = scratch_dir(spark, "tables")
    # Folders move within a file system only: tables for another one are written below a landing root there.
    places = {file_system(spark, scratch): scratch}
    at = {root: places.setdefault(file_system(spark, root), f"{root}/_{scratch.rsplit('/', 1)[1]}") for root in dict.fromkeys(os.path.dirname(job["target"]) for job in jobs)}
    in_one_job = {place: can_write(qualified(spark, place)) for place in places.values()}
    mixed: dict[str, list[dict]] = {}
    together: dict[tuple, list[dict]] = {}
    chains: dict[str, list[dict]] = {}
    for job in jobs:
        place = at[os.path.dirname(job["target"])]
        if in_one_job[place]:
            mixed.setdefault(place, []).append(job)
        else:
            together.setdefault((place, job["layout"]), []).append(job)
        chains.setdefault(job["target"], []).append(job)
    files: dict[str, str] = {}
    errors: dict[str, str] = {}
    summarized: set[str] = set()

    def write_mixed(place: str, tables: list[dict]) -> None:
        layouts = {job["layout"]: list(job["names"]) for job in tables}
        numbers = {layout: i for i, layout in enumerate(layouts)}
        wanted = spark.createDataFrame([(job["land_id"], numbers[job["layout"]]) for job in tables], "land_id string, columns_no int")
        df = spark.read.schema(f"{STAGED}, layout string").parquet(staging).drop("layout")
        if rows is not None:
            df = df.where(rows)
        n_tasks = max(-(-sum(job["n_rows"] for job in tables) // ROWS_PER_TASK), spark.sparkContext.defaultParallelism * 2)
        written = write_all_tables(df.join(F.broadcast(wanted), "land_id"), list(layouts.values()), qualified(spark, place), min(n_tasks, len(tables)), rows_per_file)
        for land_id, folder, error in written.collect():
            if error is None:
                files[land_id] = folder
                summarized.add(land_id)
            else:
                errors[land_id] = error

    def write(place: str, layout: str, tables: list[dict]) -> None:
        path = f"{place}/{uuid.uuid4().hex}"
        ids, names = [job["land_id"] for job in tables], tables[0]["names"]
        try:
            df = spark.read.schema(STAGED).parquet(f"{staging}/layout={layout}").where(F.col("land_id").isin(ids))
            if rows is not None:
                df = df.where(rows)
            # Column names have no hyphen, so these two can't meet one.
            cols = [F.expr(f"get(values, {i})").alias(name) for i, name in enumerate(names)]
            lineage = [F.col("from_file").alias("source_file_name"), F.col("from_sheet").alias("sheet_name"), F.current_timestamp().alias("ingestion_timestamp")]
            table = df.select(F.col("land_id").alias("table-id"), F.col("row_index").alias("row-index"), *cols, *lineage)
            n_tasks = -(-sum(job["n_rows"] for job in tables) // (rows_per_file or ROWS_PER_TASK))
            write_tables(table, "table-id", "row-index", path, max(1, min(n_tasks, spark.sparkContext.defaultParallelism * 4)), rows_per_file)
            files.update({land_id: f"{path}/table-id={land_id}" for land_id in ids})
        except Exception as exc:  # one failing table must not stop the others
            if len(tables) == 1:
                errors[ids[0]] = _message(exc)
            else:
                for job in tables:
                    write(place, layout, [job])

    def place(chain: list[dict]) -> None:
        for job in chain:
            if job["land_id"] in files:
                error = land_staged(spark, files[job["land_id"]], job, success_marker=rows_per_file is not None, summary=job["land_id"] not in summarized)
                if error is not None:
                    errors[job["land_id"]] = error

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda item: write_mixed(*item), mixed.items()))
        list(pool.map(lambda item: write(*item[0], item[1]), together.items()))
        list(pool.map(place, chains.values()))
    return errors


def landed_now(spark: SparkSession, t: Tables, landing_base: str | None, need_marker: bool = False) -> DataFrame:
    """The stored inventory of the landing roots together with a fresh listing of them.

    With ``need_marker``, folders whose write isn't marked as complete are left out of the listing."""
    paths = t.manifest_entries.where("output_path is not null").select(strip_one_slash(F.col("output_path")).alias("root")).distinct()
    listing = list_landing_roots(spark, {r.root: physical_root(r.root, landing_base) for r in paths.collect()})
    if need_marker:
        listing = complete_folders(listing)
    return t.landed_objects.select(*listing.columns).unionByName(listing)


def run_landing(
    spark: SparkSession,
    root: str | Tables,
    landed: DataFrame | None = None,
    landing_base: str | None = None,
    force: bool = False,
    parallelism: int | None = None,
    rows_per_file: int | None = None,
    resume_dir: str | None = None,
) -> LandingRun:
    """Run every manifest of the tables at ``root``: decide outcomes, stage and land tables.

    ``landed`` is the listing of the landing roots before the run.  When None, it is the stored
    inventory (``landed_objects``) and what the roots really hold now, so a plain second run skips
    whatever the first one wrote.  ``landing_base`` mirrors every root below a folder instead of writing to the
    roots themselves.  ``parallelism`` is how many table writes run at once (by default the
    cluster's default parallelism, between 4 and 64): each is one Spark job for all tables of the same columns.

    ``rows_per_file`` lands large tables as several files, written by as many tasks.  The folder then
    counts as landed only once Spark's success marker is there, which comes after the last file.

    ``resume_dir`` keeps the run's decisions.  A run that was stopped and starts again with the same folder
    sticks to them: it writes only the tables that are still missing and reports all as written.
    """
    if parallelism is None:
        parallelism = max(4, min(64, spark.sparkContext.defaultParallelism))
    t = root if isinstance(root, Tables) else Tables(spark, root)
    if landed is None and not force:
        landed = landed_now(spark, t, landing_base, need_marker=rows_per_file is not None)
    work = scratch_dir(spark, "landing-run")
    decisions = f"{resume_dir or work}/outcomes"
    resumed = "_SUCCESS" in folder_files(spark, decisions)
    if not resumed:
        outcomes, headers = entry_outcomes(t, landed, force=force)
        outcomes = outcomes.withColumn(
            "land_id", F.when((F.col("own_status") == "written") & ~F.col("was_landed"), F.concat_ws("_", "manifest_id", "entry_no"))
        ).join(headers.select(*ENTRY_KEY, "names"), ENTRY_KEY, "left")
        outcomes.write.mode("overwrite").parquet(decisions)
    outcomes = spark.read.parquet(decisions)
    staging = f"{work}/staging"
    targets: dict[tuple, str] = {}

    def land(written: DataFrame) -> dict[str, str]:
        """Stage and write the tables of these entries; returns the errors by ``land_id``."""
        jobs = []
        for row in written.select("land_id", "root", "folder", "names", layout_of(F.col("names")).alias("layout"), "n_rows", "run_pos").orderBy("run_pos").collect():
            target = physical_root(row["root"], landing_base) + "/" + row["folder"]
            targets[(row["root"], row["folder"])] = target
            jobs.append(row.asDict() | {"target": target})
        if not jobs:
            return {}
        stage_rows(spark, t, written, staging)
        return land_tables(spark, staging, jobs, rows_per_file=rows_per_file, parallelism=parallelism)

    report, failures = outcomes, {}
    tried = outcomes.where("status = 'written'").select("land_id")
    missing = outcomes.where("status = 'written'")
    if resumed and landed is not None:
        # None of these folders was there when the run decided, so it wrote those that are there now.
        there = landed_folders(landed).where("landed").select(F.col("output_path").alias("root"), "folder")
        missing = missing.join(there, ["root", "folder"], "left_anti")
    failed_now = land(missing)
    while failed_now:
        # A failed write leaves its folder to the next entry that can be written there.
        failures |= failed_now
        errors = spark.createDataFrame(list(failures.items()), "land_id string, write_error string")
        report = _settled(
            outcomes.drop("status", "is_final", "n_rows", "error")
            .join(errors, "land_id", "left")
            .withColumn("own_status", F.when(F.col("write_error").isNotNull(), "failed").otherwise(F.col("own_status")))
            .withColumn("own_error", F.coalesce("write_error", "own_error")),
            force,
        )
        following = report.where("status = 'written'").join(tried, "land_id", "left_anti")
        tried = tried.union(following.select("land_id"))
        failed_now = land(following)
    return LandingRun(report=report, outcomes=outcomes, staging=staging if targets else None, targets=targets, landing_base=landing_base)


def _fresh_base(spark: SparkSession) -> str:
    return scratch_dir(spark, "landing")


def ingest_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Run every submitted manifest and report each entry's outcome (landing into a fresh area)."""
    run = run_landing(spark, root, landing_base=_fresh_base(spark))
    return run.report.select("manifest_id", "entry_no", "folder", "status", "n_rows", "error")


def summarize_run(report: DataFrame) -> DataFrame:
    """Per manifest: entries, entries per status, and rows landed by its written entries."""
    counts = [
        F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
        for s in ("written", "skipped", "too_short", "failed", "invalid")
    ]
    return report.groupBy("manifest_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        *counts,
        F.coalesce(F.sum(F.when(F.col("status") == "written", F.col("n_rows"))), F.lit(0)).cast("long").alias("rows_landed"),
    )


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the landing and summarize it per manifest: outcomes per status and rows landed."""
    run = run_landing(spark, root, landing_base=_fresh_base(spark))
    return summarize_run(run.report)


def landed_cells_of(spark: SparkSession, run: LandingRun, headers_names: DataFrame | None = None) -> DataFrame:
    """Cell-by-cell content of the tables a run wrote, read from the run's staging table."""
    schema = "root string, folder string, row_index int, position int, column_name string, value string, source_file_name string, sheet_name string"
    if run.staging is None:
        return spark.createDataFrame([], schema)
    staged = staged_rows(spark, run.staging)
    written = run.report.where(F.col("status") == "written").select("land_id", "root", "folder", "input_path", "sheet_name", "names")
    cells = staged.join(written, "land_id").select(
        "root", "folder", "row_index", "input_path", "sheet_name", "values",
        F.posexplode("names").alias("pos0", "column_name"),
    )
    return cells.select(
        "root", "folder", "row_index", (F.col("pos0") + 1).cast("int").alias("position"),
        "column_name", F.get(F.col("values"), F.col("pos0")).alias("value"),
        F.col("input_path").alias("source_file_name"), "sheet_name",
    )


def landed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Run the landing and return every written table cell by cell (row, position, name, value)."""
    run = run_landing(spark, root, landing_base=_fresh_base(spark))
    return landed_cells_of(spark, run)


def read_landed(spark: SparkSession, folders: dict) -> DataFrame:
    """Read landed folders as one table, combining their columns by name.

    ``folders`` maps ``(root, folder)`` to the folder's path.  One scan with schema merging
    reads them all; each row gets ``__root`` and ``__folder`` from the path of the file it
    came from.  Folders are named one by one, so ``_``-prefixed folders are read too.
    """
    if not folders:
        return spark.createDataFrame([], "__root string, __folder string")
    df = spark.read.option("mergeSchema", "true").parquet(*folders.values())
    where = spark.createDataFrame(
        [(_norm_path(p), k[0], k[1]) for k, p in folders.items()], "__dir string, __root string, __folder string"
    )
    return df.withColumn("__dir", _parent_folder()).join(F.broadcast(where), "__dir").drop("__dir")


def read_alike(spark: SparkSession, tables: dict[str, str], names: list[str]) -> DataFrame:
    """Read landed tables that all have the header columns ``names``; ``tables`` maps a key to each folder.

    Each row has its table's key as ``table-id`` and its place in the file as ``row-index``.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, *LINEAGE_COLUMNS[:2]]] + [T.StructField(LINEAGE_COLUMNS[2], T.TimestampType())])
    df = spark.read.schema(schema).parquet(*tables.values())
    where = spark.createDataFrame([(_norm_path(path), key) for key, path in tables.items()], "`folder-path` string, `table-id` string")
    df = df.select("*", _parent_folder().alias("folder-path"), F.col("_metadata.row_index").alias("row-index"))
    return df.join(F.broadcast(where), "folder-path").drop("folder-path")


def _parent_folder() -> Column:
    """The folder of the file that a row was read from, written like ``_norm_path``."""
    return _norm_path_col(F.regexp_replace(F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))"), "/[^/]*$", ""))


def _norm_path(path: str) -> str:
    path = path.rstrip("/")
    return re.sub(r"^file:/+", "/", path)


def _norm_path_col(path):
    return F.regexp_replace(path, "^file:/+", "/")


def landed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Run the landing, read every written folder back, and profile each table read."""
    run = run_landing(spark, root, landing_base=_fresh_base(spark))
    written = run.report.where(F.col("status") == "written").select("root", "folder").collect()
    folders = {(r["root"], r["folder"]): run.targets[(r["root"], r["folder"])] for r in written}
    schema = "root string, folder string, n_rows bigint, column_names array<string>, n_nonnull bigint"
    if not folders:
        return spark.createDataFrame([], schema)
    with ThreadPoolExecutor(max_workers=max(4, min(64, spark.sparkContext.defaultParallelism))) as pool:
        own_columns = dict(zip(folders, pool.map(lambda path: spark.read.parquet(path).columns, folders.values())))
    combined = read_landed(spark, folders)
    header_cols = [c for c in combined.columns if c not in LINEAGE_COLUMNS and c not in ("__root", "__folder")]
    nonnull = sum((F.col(f"`{c}`").isNotNull().cast("long") for c in header_cols), F.lit(0).cast("long"))
    counts = combined.groupBy(F.col("__root").alias("root"), F.col("__folder").alias("folder")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(nonnull).cast("long").alias("n_nonnull")
    )
    cols = spark.createDataFrame([(k[0], k[1], v) for k, v in own_columns.items()], "root string, folder string, column_names array<string>")
    return counts.join(cols, ["root", "folder"]).select("root", "folder", "n_rows", "column_names", "n_nonnull")


def written_tables(run: LandingRun) -> list[dict]:
    rows = (
        run.report.where(F.col("status") == "written")
        .select("land_id", "root", "folder", "input_path", "sheet_name", "names", "n_rows", layout_of(F.col("names")).alias("layout"), "run_pos")
        .orderBy("run_pos")
        .collect()
    )
    return [
        {"land_id": r["land_id"], "root": r["root"], "folder": r["folder"], "target": run.targets[(r["root"], r["folder"])],
         "names": list(r["names"]), "n_rows": r["n_rows"], "layout": r["layout"], "input_path": r["input_path"], "sheet_name": r["sheet_name"]}
        for r in rows
    ]


def folder_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in a folder (empty if it does not exist)."""
    p = hadoop_path(spark)(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]


def parquet_land_check(spark: SparkSession, root: str) -> DataFrame:
    """Land every written table, rewrite each with its even-numbered data rows, inspect folders.

    Shows the landing write contract: the folder is replaced whole (one data file left),
    summary metadata is written and no success marker is.  A table without even-numbered
    rows is not rewritten.
    """
    run = run_landing(spark, root, landing_base=_fresh_base(spark))
    jobs = written_tables(run)
    schema = "root string, folder string, n_data_files int, has_success_marker boolean, has_summary_metadata boolean, n_rows bigint"
    if not jobs:
        return spark.createDataFrame([], schema)
    even = F.col("row_index") % 2 == 0
    has_even = {r["land_id"] for r in staged_rows(spark, run.staging).where(even).select("land_id").distinct().collect()}
    errors = land_tables(spark, run.staging, [job for job in jobs if job["land_id"] in has_even], rows=even)
    if errors:
        raise RuntimeError("some tables could not be rewritten: " + "; ".join(f"{land_id}: {error}" for land_id, error in errors.items()))
    folders = {(j["root"], j["folder"]): j["target"] for j in jobs}
    counts = read_landed(spark, folders).groupBy(F.col("__root").alias("root"), F.col("__folder").alias("folder")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    with ThreadPoolExecutor(max_workers=max(4, min(64, spark.sparkContext.defaultParallelism))) as pool:
        found = list(pool.map(lambda path: folder_files(spark, path), folders.values()))
    facts = []
    for (r, f), files in zip(folders, found):
        data_files = [x for x in files if not x.startswith(("_", "."))]
        facts.append((r, f, len(data_files), "_SUCCESS" in files, "_metadata" in files and "_common_metadata" in files))
    inspected = spark.createDataFrame(facts, "root string, folder string, n_data_files int, has_success_marker boolean, has_summary_metadata boolean")
    return inspected.join(counts, ["root", "folder"], "left").select(
        "root", "folder", "n_data_files", "has_success_marker", "has_summary_metadata",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )


def rerun_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Run the landing twice; the second run finds what the first wrote and must write nothing new."""
    base = _fresh_base(spark)
    run_landing(spark, root, landing_base=base)
    second = run_landing(spark, root, landing_base=base)
    return second.report.select("manifest_id", "entry_no", "folder", "status", "n_rows")


def force_reingest(spark: SparkSession, root: str) -> DataFrame:
    """Reload every entry whatever has landed; the last written entry of a folder is what stays."""
    run = run_landing(spark, root, landing_base=_fresh_base(spark), force=True)
    return run.report.select("manifest_id", "entry_no", "folder", "status", "n_rows", "is_final")


def ingest_sheet(
    spark: SparkSession,
    root: str,
    manifest_id: int,
    entry_no: int,
    force: bool = False,
    landing_base: str | None = None,
) -> DataFrame:
    """Land one manifest entry on its own and return its table in long form.

    Only ``landed_objects`` tells what has landed (``force`` ignores it); the entry's own
    keys decide its validity.  Nothing is returned unless the entry is written.
    """
    t = Tables(spark, root)
    t.manifest_entries = t.manifest_entries.where(
        (F.col("manifest_id") == F.lit(manifest_id)) & (F.col("entry_no") == F.lit(entry_no))
    )
    run = run_landing(spark, t, landing_base=landing_base or _fresh_base(spark), force=force)
    return landed_cells_of(spark, run).select(
        "row_index", "position", "column_name", "value", "source_file_name", "sheet_name"
    )


def first_pending_entry(spark: SparkSession, root: str):
    """Key (manifest_id, entry_no) of the first entry in run order that a full run writes, or None.

    Such an entry has valid keys, a readable sheet with data and a folder absent from
    ``landed_objects``, so landing it on its own writes it too.  Only one key row reaches the
    driver.
    """
    out = planned_outcomes(spark, root).where(F.col("status") == "written")
    return out.orderBy("run_pos").select(*ENTRY_KEY).first()


def ingest_first_pending(spark: SparkSession, root: str) -> DataFrame:
    """Land the first pending entry on its own (the single-entry job on real inputs)."""
    first = first_pending_entry(spark, root)
    if first is None:
        return spark.createDataFrame([], "row_index int, position int, column_name string, value string, source_file_name string, sheet_name string")
    return ingest_sheet(spark, root, first["manifest_id"], first["entry_no"])


def jdbc_round_trip(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Land every table, load each into a database table over JDBC, and count what reads back.

    By default the database is an in-memory embedded Derby database of this process.
    """
    from sheetlake.operators.sink import jdbc_load

    run = run_landing(spark, root, landing_base=_fresh_base(spark))
    jobs = written_tables(run)
    schema = "root string, folder string, n_rows bigint, n_columns int"
    if url is None:
        url = f"jdbc:derby:memory:landed_{os.getpid()}_{int(dt.datetime.now().timestamp() * 1000)};create=true"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}

    def load(i: int) -> tuple:
        job, table_name = jobs[i], f"LANDED_{i + 1}"
        df = spark.read.parquet(job["target"])
        jdbc_load(df, url, table_name, mode="overwrite", **options)
        back = spark.read.format("jdbc").option("url", url).option("dbtable", table_name).option("pushDownPredicate", "false")
        for k, v in options.items():
            back = back.option(k, v)
        back = back.load()
        return job["root"], job["folder"], back.count(), len(back.columns)

    with ThreadPoolExecutor(max_workers=8) as pool:
        return spark.createDataFrame(list(pool.map(load, range(len(jobs)))), schema)


def planned_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Entry outcomes of a landing run as decided before writing (no files touched)."""
    t = Tables(spark, root)
    return entry_outcomes(t, t.landed_objects)[0]


def manifest_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per current workbook: its sheets, those named by some manifest entry, and those written."""
    from sheetlake.plans.uploads import current_uploads

    t = Tables(spark, root)
    cur = current_uploads(t.workbook_uploads.select("upload_id", "path", "version")).select("upload_id", "path")
    sheets = cur.join(t.workbook_sheets.select("upload_id", "sheet_name"), "upload_id")
    named = t.manifest_entries.select(F.col("input_path").alias("path"), "sheet_name").distinct()
    written = planned_outcomes(spark, root).where(F.col("status") == "written").select("upload_id", "sheet_name").distinct()
    flagged = (
        sheets.join(named.withColumn("is_named", F.lit(1)), ["path", "sheet_name"], "left")
        .join(written.withColumn("is_written", F.lit(1)), ["upload_id", "sheet_name"], "left")
    )
    return flagged.groupBy("upload_id", "path").agg(
        F.count(F.lit(1)).alias("n_sheets"),
        F.count("is_named").alias("n_named"),
        F.count("is_written").alias("n_written"),
    )


def stale_landed_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Written entries whose workbook path has since been re-uploaded (reruns would skip them)."""
    from sheetlake.plans.uploads import distinct_uploads

    t = Tables(spark, root)
    versions = distinct_uploads(t.workbook_uploads.select("upload_id", "path", "version")).select(
        F.col("path").alias("input_path"), F.col("version").alias("v")
    ).distinct()
    written = planned_outcomes(spark, root).where(F.col("status") == "written").select(
        *ENTRY_KEY, "folder", "input_path", F.col("version").alias("used_version")
    )
    return (
        written.join(versions, "input_path")
        .groupBy(*ENTRY_KEY, "folder", "used_version")
        .agg(F.max("v").alias("latest_version"), F.count(F.when(F.col("v") > F.col("used_version"), 1)).alias("n_newer"))
        .where(F.col("latest_version") > F.col("used_version"))
    )


# ---------------------------------------------------------------------------------------------
# The same outcomes stated in SQL (DuckDB dialect), for checking the plan above.

INGEST_MANIFESTS_SQL = OUTCOMES_CTE + """
SELECT manifest_id, entry_no, folder, status,
       CASE WHEN status = 'written' THEN n_data_rows END AS n_rows,
       CASE WHEN status IN ('failed', 'invalid') THEN own_error END AS error
FROM outcomes
"""

RUN_REPORT_SQL = OUTCOMES_CTE + """
SELECT manifest_id, count(*) AS n_entries,
       count(*) FILTER (WHERE status = 'written') AS n_written,
       count(*) FILTER (WHERE status = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE status = 'too_short') AS n_too_short,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE status = 'invalid') AS n_invalid,
       CAST(coalesce(sum(n_data_rows) FILTER (WHERE status = 'written'), 0) AS BIGINT) AS rows_landed
FROM outcomes GROUP BY manifest_id
"""

RERUN_MANIFESTS_SQL = OUTCOMES_CTE + """
SELECT manifest_id, entry_no, folder,
       CASE WHEN status IN ('written', 'skipped') THEN 'skipped' ELSE status END AS status,
       CAST(NULL AS BIGINT) AS n_rows
FROM outcomes
"""

FORCE_REINGEST_SQL = OUTCOMES_CTE + """
SELECT manifest_id, entry_no, folder, own_status AS status,
       CASE WHEN own_status = 'written' THEN n_data_rows END AS n_rows,
       CASE WHEN own_status = 'written' THEN (submitted_at, manifest_id, entry_no) = last_written END AS is_final
FROM outcomes
"""

NONEMPTY_SHEETS_SQL = OUTCOMES_CTE + """
SELECT s.manifest_id, s.entry_no, s.input_path AS source_file_name, s.sheet_name, c.n_data_rows AS n_rows
FROM shaped s JOIN checks c USING (manifest_id, entry_no)
"""

STALE_LANDED_SHEETS_SQL = OUTCOMES_CTE + """
SELECT o.manifest_id, o.entry_no, o.folder, o.version AS used_version,
       max(u.version) AS latest_version, count(*) FILTER (WHERE u.version > o.version) AS n_newer
FROM outcomes o JOIN (SELECT DISTINCT path, version FROM uploads) u ON u.path = o.input_path
WHERE o.status = 'written'
GROUP BY 1, 2, 3, 4 HAVING max(u.version) > o.version
"""

MANIFEST_COVERAGE_SQL = OUTCOMES_CTE + """,
cur AS (SELECT path, arg_max(upload_id, version) AS upload_id FROM workbook_uploads GROUP BY path)
SELECT c.upload_id, c.path, count(*) AS n_sheets,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM manifest_entries m WHERE m.input_path = c.path AND m.sheet_name = s.sheet_name)) AS n_named,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM outcomes o WHERE o.status = 'written' AND o.upload_id = c.upload_id AND o.sheet_name = s.sheet_name)) AS n_written
FROM cur c JOIN workbook_sheets s ON s.upload_id = c.upload_id
GROUP BY 1, 2
"""


def _written_cells_sql() -> str:
    value = sql_render("s.cells[d.position]", "s.kinds[d.position]", "h.date_system")
    return header_cells_cte() + """,
written_cells AS (
  SELECT o.root, o.folder, s.row_index, d.position, d.column_name, """ + value + """ AS value,
         o.input_path AS source_file_name, o.sheet_name
  FROM outcomes o JOIN shaped h USING (manifest_id, entry_no)
  JOIN sheet_rows s ON s.upload_id = h.upload_id AND s.sheet_name = h.sheet_name
   AND s.row_index > h.header_row AND s.row_index >= h.data_start_row_index
  JOIN deduped d ON d.manifest_id = o.manifest_id AND d.entry_no = o.entry_no
  WHERE o.status = 'written')
"""


LANDED_CELLS_SQL = _written_cells_sql() + """
SELECT * FROM written_cells
"""

LANDED_SCAN_SQL = _written_cells_sql() + """,
names AS (
  SELECT o.root, o.folder, list(d.column_name ORDER BY d.position) AS header_names
  FROM outcomes o JOIN deduped d USING (manifest_id, entry_no) WHERE o.status = 'written' GROUP BY 1, 2)
SELECT o.root, o.folder, o.n_data_rows AS n_rows,
       list_concat(n.header_names, ['source_file_name', 'sheet_name', 'ingestion_timestamp']) AS column_names,
       (SELECT count(value) FROM written_cells w WHERE w.root = o.root AND w.folder = o.folder) AS n_nonnull
FROM outcomes o JOIN names n USING (root, folder) WHERE o.status = 'written'
"""

PARQUET_LAND_SQL = _written_cells_sql() + """,
even AS (SELECT root, folder, count(DISTINCT row_index) AS n_even FROM written_cells WHERE row_index % 2 = 0 GROUP BY 1, 2)
SELECT o.root, o.folder, 1 AS n_data_files, false AS has_success_marker, true AS has_summary_metadata,
       CAST(CASE WHEN coalesce(e.n_even, 0) > 0 THEN e.n_even ELSE o.n_data_rows END AS BIGINT) AS n_rows
FROM outcomes o LEFT JOIN even e USING (root, folder) WHERE o.status = 'written'
"""

JDBC_LOAD_SQL = OUTCOMES_CTE + """
SELECT o.root, o.folder, o.n_data_rows AS n_rows, CAST(s.width + 3 AS INTEGER) AS n_columns
FROM outcomes o JOIN shaped s USING (manifest_id, entry_no) WHERE o.status = 'written'
"""

"""Landing run scenarios on the smallest tables: layout, outcomes, reruns, forced reloads."""

import os

import pytest
from pyspark.sql import functions as F

from sheetlake.functions.naming import LINEAGE_COLUMNS
from sheetlake.plans import landing
from sheetlake.session import scratch_dir
from sheetlake.sources.tables import Tables
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def first_run(spark):
    base = scratch_dir(spark, "test-landing")
    run = landing.run_landing(spark, tables_dir("sf0.001"), landing_base=base)
    return base, run, run.report.collect()


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_every_entry_reported_once(spark, first_run):
    _base, _run, report = first_run
    entries = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "manifest_entries.parquet")).count()
    keys = {(r["manifest_id"], r["entry_no"]) for r in report}
    assert len(report) == entries == len(keys)
    assert {r["status"] for r in report} <= {"written", "skipped", "too_short", "failed", "invalid"}
    for r in report:
        assert (r["n_rows"] is not None) == (r["status"] == "written")


def test_written_folders_layout(spark, first_run):
    _base, run, report = first_run
    written = [r for r in report if r["status"] == "written"]
    assert written, "the smallest tables land at least one sheet"
    assert len({(r["root"], r["folder"]) for r in written}) == len(written)
    for r in written:
        target = run.targets[(r["root"], r["folder"])]
        files = os.listdir(_local(target))
        data = [f for f in files if not f.startswith(("_", "."))]
        assert len(data) == 1 and "_metadata" in files and "_common_metadata" in files and "_SUCCESS" not in files
        table = spark.read.parquet(target)
        assert table.columns == list(r["names"]) + list(LINEAGE_COLUMNS)
        assert dict(table.dtypes)["ingestion_timestamp"] == "timestamp"
        assert table.count() == r["n_rows"]
        assert table.select("source_file_name", "sheet_name").distinct().collect() == [(r["input_path"], r["sheet_name"])]
        assert table.select("ingestion_timestamp").distinct().count() == 1


def test_rerun_writes_nothing(spark, first_run):
    base, run, report = first_run
    times = {t: os.stat(_local(t)).st_mtime_ns for t in run.targets.values()}
    again = landing.run_landing(spark, tables_dir("sf0.001"), landing_base=base)
    second = {(r["manifest_id"], r["entry_no"]): r["status"] for r in again.report.collect()}
    assert times == {t: os.stat(_local(t)).st_mtime_ns for t in run.targets.values()}
    for r in report:
        want = "skipped" if r["status"] in ("written", "skipped") else r["status"]
        assert second[(r["manifest_id"], r["entry_no"])] == want


def test_next_entry_takes_over_after_a_failed_write(spark, monkeypatch):
    tables = Tables(spark, tables_dir("sf0.001"))
    first = landing.planned_outcomes(spark, tables_dir("sf0.001")).where("status = 'written'").orderBy("run_pos").first()
    entries = tables.manifest_entries
    again = entries.where((F.col("manifest_id") == first.manifest_id) & (F.col("entry_no") == first.entry_no))
    # The same entry twice more, in later manifests made up for this test.
    for n in (1, 2):
        later = again.withColumn("manifest_id", F.lit(10**9 + n).cast("long")).withColumn("submitted_at", F.expr(f"timestamp '2027-01-0{n} 00:00:00'"))
        entries = entries.unionByName(later)
    tables.manifest_entries = entries
    broken, write = f"{first.manifest_id}_{first.entry_no}", landing.land_staged
    monkeypatch.setattr(landing, "land_staged", lambda s, staging, job, **options: "no space left" if job["land_id"] == broken else write(s, staging, job, **options))
    run = landing.run_landing(spark, tables, landed=tables.landed_objects, landing_base=scratch_dir(spark, "test-landing"))
    got = {r.manifest_id: r for r in run.report.where((F.col("root") == first.root) & (F.col("folder") == first.folder)).orderBy(F.desc("run_pos")).collect()}
    assert (got[first.manifest_id].status, got[first.manifest_id].error) == ("failed", "no space left")
    assert sum(r.status == "written" for r in got.values()) == 1
    taken = next(r for r in got.values() if r.status == "written")
    assert spark.read.parquet(run.targets[(first.root, first.folder)]).count() == taken.n_rows > 0


def test_force_marks_one_final_per_folder(spark):
    out = landing.force_reingest(spark, tables_dir("sf0.001")).collect()
    assert "skipped" not in {r["status"] for r in out}
    finals = {}
    for r in out:
        if r["status"] == "written":
            finals.setdefault(r["folder"], []).append(r["is_final"])
        else:
            assert r["is_final"] is None
    assert finals and all(v.count(True) >= 1 for v in finals.values())


def test_a_root_ending_in_two_slashes_counts_as_landed(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    first = landing.planned_outcomes(spark, tables_dir("sf0.001")).where("status = 'written'").orderBy("run_pos").first()
    t.manifest_entries = t.manifest_entries.where(F.col("manifest_id") == first.manifest_id).where(F.col("entry_no") == first.entry_no).withColumn("output_path", F.lit("lake://odd//"))
    base = scratch_dir(spark, "test-slashes")
    runs = [landing.run_landing(spark, t, landing_base=base).report.collect()[0].status for _ in range(2)]
    assert runs == ["written", "skipped"]


def test_several_files_count_only_with_their_marker(spark):
    root, base = tables_dir("sf0.001"), scratch_dir(spark, "test-files")
    run = landing.run_landing(spark, root, landing_base=base, rows_per_file=20)
    written = {(r.root, r.folder): r for r in run.report.where("status = 'written'").collect()}
    broken = max(written, key=lambda key: written[key].n_rows)
    for key, row in written.items():
        folder = _local(run.targets[key])
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert (len(files) > 1) == (row.n_rows > 20) and "_SUCCESS" in os.listdir(folder)
        assert spark.read.parquet(run.targets[key]).count() == row.n_rows
    os.remove(_local(run.targets[broken]) + "/_SUCCESS")
    again = landing.run_landing(spark, root, landing_base=base, rows_per_file=20)
    assert [(r.root, r.folder) for r in again.report.where("status = 'written'").collect()] == [broken]


def test_tables_of_the_same_columns_are_written_together_and_in_sheet_order(spark, monkeypatch):
    # As in a file system that only Spark can write to.
    monkeypatch.setattr(landing, "can_write", lambda uri: False)
    jobs, write = [], landing.write_tables
    monkeypatch.setattr(landing, "write_tables", lambda *args: jobs.append(args) or write(*args))
    run = landing.run_landing(spark, tables_dir("sf0.01"), landing_base=scratch_dir(spark, "test-layouts"))
    written = run.report.where("status = 'written'").collect()
    assert len(jobs) == len({tuple(r.names) for r in written}) < len(written)
    staged = landing.staged_rows(spark, run.staging)
    for r in written[:3]:
        rows = staged.where(F.col("land_id") == r.land_id).orderBy("row_index").select("values").collect()
        table = spark.read.parquet(run.targets[(r.root, r.folder)]).drop(*LINEAGE_COLUMNS).collect()
        assert [list(row) for row in table] == [row["values"] for row in rows]


def test_tables_of_all_columns_are_written_by_one_job_and_in_sheet_order(spark, monkeypatch):
    jobs, write = [], landing.write_all_tables
    monkeypatch.setattr(landing, "write_all_tables", lambda *args: jobs.append(args) or write(*args))
    run = landing.run_landing(spark, tables_dir("sf0.01"), landing_base=scratch_dir(spark, "test-one-job"))
    written = run.report.where("status = 'written'").collect()
    assert len(jobs) == 1 < len({tuple(r.names) for r in written})
    staged = landing.staged_rows(spark, run.staging)
    for r in written[:3]:
        rows = staged.where(F.col("land_id") == r.land_id).orderBy("row_index").select("values").collect()
        table = spark.read.parquet(run.targets[(r.root, r.folder)])
        assert table.columns == [*r.names, *LINEAGE_COLUMNS]
        assert [list(row) for row in table.drop(*LINEAGE_COLUMNS).collect()] == [row["values"] for row in rows]

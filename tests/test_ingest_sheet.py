"""Landing one manifest entry on its own: written, skipped when landed, reloaded when forced."""

import pytest
from pyspark.sql import functions as F

from sheetlake.plans import headers, landing
from sheetlake.session import scratch_dir
from sheetlake.sources.tables import Tables
from tests.conftest import tables_dir

COLUMNS = ["row_index", "position", "column_name", "value", "source_file_name", "sheet_name"]


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.01")


@pytest.fixture(scope="module")
def outcomes(spark, root):
    return landing.planned_outcomes(spark, root).cache()


def _expected(spark, root, key):
    cells = headers.promote_header(spark, root).where(
        (F.col("manifest_id") == key["manifest_id"]) & (F.col("entry_no") == key["entry_no"])
    )
    return sorted(tuple(r) for r in cells.select("row_index", "position", "column_name", "value").collect())


def test_pending_entry_lands_its_table(spark, root, outcomes):
    key = landing.first_pending_entry(spark, root)
    assert key is not None
    entry = outcomes.where((F.col("manifest_id") == key["manifest_id"]) & (F.col("entry_no") == key["entry_no"])).first()
    got = landing.ingest_sheet(spark, root, key["manifest_id"], key["entry_no"], landing_base=scratch_dir(spark, "one-entry"))
    assert got.columns == COLUMNS
    rows = got.collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in rows) == _expected(spark, root, key)
    assert {(r["source_file_name"], r["sheet_name"]) for r in rows} == {(entry["input_path"], entry["sheet_name"])}
    assert len({r["row_index"] for r in rows}) == entry["n_rows"]


def test_landed_folder_skipped_unless_forced(spark, root, outcomes):
    t = Tables(spark, root)
    landed = landing.landed_folders(t.landed_objects).where("landed").select(
        F.col("output_path").alias("root"), "folder"
    )
    # An entry that would land on its own, but whose folder the listing already holds.
    candidates = (
        landing.entry_outcomes(t, None)[0]
        .where(F.col("status") == "written")
        .join(landed, ["root", "folder"], "left_semi")
        .orderBy("run_pos")
    )
    key = candidates.select("manifest_id", "entry_no").first()
    assert key is not None, "the tables promise folders landed before the run"
    skipped = landing.ingest_sheet(spark, root, key["manifest_id"], key["entry_no"], landing_base=scratch_dir(spark, "skip"))
    assert skipped.count() == 0
    forced = landing.ingest_sheet(
        spark, root, key["manifest_id"], key["entry_no"], force=True, landing_base=scratch_dir(spark, "force")
    )
    got = sorted((r[0], r[1], r[2], r[3]) for r in forced.collect())
    assert got and got == _expected(spark, root, key)


def test_entry_with_a_missing_key_writes_nothing(spark):
    root = tables_dir("odd")
    own_keys = ["sheet_name", "header_row_index", "data_start_row_index", "input_path", "output_path"]
    missing = F.lit(False)
    for k in own_keys:
        missing = missing | F.col(k).isNull()
    key = Tables(spark, root).manifest_entries.where(missing).orderBy("manifest_id", "entry_no").first()
    assert key is not None, "the odd tables hold entries without some key"
    got = landing.ingest_sheet(spark, root, key["manifest_id"], key["entry_no"], force=True, landing_base=scratch_dir(spark, "bad"))
    assert got.count() == 0


def test_row_checks_shuffle_no_cells(spark, root, capsys):
    entry = [(1, 0, 1, "AST", 0, 0, 3, 1900)]
    entries = spark.createDataFrame(entry, "manifest_id long, entry_no int, upload_id long, sheet_name string, header_row int, data_start_row_index int, width int, date_system int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        headers.entry_checks(Tables(spark, root), entries).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node]
    assert exchanges and not any("cells#" in node for node in exchanges)

"""Proposed asset classes against the classes that variants of a name stand for."""

from sheetlake.plans.class_model import propose_classes, sheet_class_model
from sheetlake.plans.sheets import class_name_variants
from sheetlake.sources.tables import read_table
from tests.conftest import tables_dir

FEATURES = "upload_id long, sheet_name string, column_name string, word string, share double"


def test_variants_get_their_class(spark):
    root = tables_dir("sf0.1")
    proposed = {(r.upload_id, r.sheet_name): r for r in sheet_class_model(spark, root).collect()}
    codes = {r.class_code for r in read_table(spark, root, "asset_classes").collect()}
    assert all(r.class_code in codes and 0 <= r.confidence <= 1 and r.sheet_name not in codes for r in proposed.values())
    right = [proposed[r.upload_id, r.sheet_name].class_code == r.class_code for r in class_name_variants(spark, root).collect() if (r.upload_id, r.sheet_name) in proposed]
    assert len(right) > 20 and sum(right) >= 0.9 * len(right)


def test_every_sheet_gets_a_class_if_there_is_one(spark):
    known = [(1, "A", "asset_id", "pol", 1.0, "A"), (1, "B", "asset_id", "mtr", 0.9, "B"), (1, "B", "asset_id", "pol", 0.1, "B")]
    unknown = spark.createDataFrame([(2, "x", "asset_id", "pol", 1.0), (2, "y", "asset_id", "mtr", 1.0), (2, "z", "asset_id", "new", 1.0)], FEATURES)
    got = propose_classes(spark.createDataFrame(known, FEATURES + ", class_code string"), unknown).collect()
    assert {r.sheet_name: r.class_code for r in got} == {"x": "A", "y": "B", "z": "A"}
    assert {r.sheet_name: r.confidence for r in got}["z"] == 0.5
    assert propose_classes(spark.createDataFrame([], FEATURES + ", class_code string"), unknown).isEmpty()

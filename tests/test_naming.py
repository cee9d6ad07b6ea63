import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetlake.functions.naming import clean_name, clean_name_py, folder_name, folder_name_py, unique_names

CLEAN_CASES = [
    (" Asset ID ", "asset_id"),
    ("Voltage (kV)", "voltage__kv_"),
    ("Area m²", "area_m²"),
    ("Länge (m)", "länge__m_"),
    ("###", "___"),
    ("x\ny", "x_y"),
    ("2024", "2024"),
    ("2024 Count", "2024_count"),
    ("Größe", "größe"),
    (None, "col"),
    ("", "col"),
    ("  ", "col"),
    (" Name\t", "name"),
]

UNIQUE_CASES = [
    (["a", "a", "a_1"], ["a", "a_1", "a_1_1"]),
    (["a", "a_1", "a"], ["a", "a_1", "a_2"]),
    (["a_2", "a", "a", "a"], ["a_2", "a", "a_1", "a_3"]),
    (["name", "name"], ["name", "name_1"]),
    (["col", "col"], ["col", "col_1"]),
    (["sheet_name"], ["sheet_name_1"]),
    (["a_b", "a_b", "a_b"], ["a_b", "a_b_1", "a_b_2"]),
]

FOLDER_CASES = [
    ("METER_AREA", "METER_AREA"),
    ("4-NOT SPECIFIED", "4_NOT_SPECIFIED"),
    ("Größe", "Gr__e"),
    ("(old)", "_old_"),
    ("A B", "A_B"),
    ("A-B", "A_B"),
]


@pytest.mark.parametrize("cell,name", CLEAN_CASES)
def test_clean_name_python(cell, name):
    assert clean_name_py(cell) == name


def test_clean_name_spark_matches(spark):
    df = spark.createDataFrame([(c,) for c, _ in CLEAN_CASES], "c string")
    got = [r[0] for r in df.select(clean_name(F.col("c"))).collect()]
    assert got == [n for _, n in CLEAN_CASES]


@pytest.mark.parametrize("names,expected", UNIQUE_CASES)
def test_unique_names(names, expected):
    assert unique_names(names) == expected


@pytest.mark.parametrize("sheet,folder", FOLDER_CASES)
def test_folder_names(spark, sheet, folder):
    assert folder_name_py(sheet) == folder
    got = spark.createDataFrame([(sheet,)], "s string").select(folder_name(F.col("s"))).first()[0]
    assert got == folder


names = st.lists(st.sampled_from(["a", "a_1", "a_2", "col", "b", "sheet_name", "x_1_1"]), max_size=12)


@settings(max_examples=200, deadline=None)
@given(names, names)
def test_unique_names_laws(first, extra):
    out = unique_names(first)
    assert len(out) == len(first)
    assert len(set(out)) == len(out)
    assert not set(out) & {"source_file_name", "sheet_name", "ingestion_timestamp"}
    assert unique_names(first + extra)[: len(first)] == out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=8)), max_size=8))
def test_clean_then_unique_never_empty(cells):
    out = unique_names([clean_name_py(c) for c in cells])
    assert all(out) and len(set(out)) == len(out)

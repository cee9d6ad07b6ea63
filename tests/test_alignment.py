"""Columns that mean the same are found by their values, measured on known names."""

from itertools import combinations

from sheetlake.plans import alignment
from tests.conftest import tables_dir

KNOWN = [
    {"area", "area_m2", "area_m²", "area__m²_"}, {"conductor", "conductor_type"}, {"district", "district_zone"}, {"feeder", "feeder_id", "feeder__"},
    {"install_date", "installation_date"}, {"last_read", "last_read_date"}, {"length", "length_m", "length__m_", "länge__m_"}, {"meter_no", "meter_no_", "meter_number"},
    {"northing", "y", "y_coord"}, {"easting", "x", "x_coord"}, {"object_id", "objectid"}, {"perimeter", "perimeter_m", "perimeter__m_"}, {"phases", "no__of_phases"},
    {"rating", "rating_kva", "rating__kva_"}, {"reading", "reading_kwh", "reading__kwh_"}, {"serial_no", "serial_no_", "serial_number"},
    {"service_point", "service_point_id"}, {"is_smart", "smart", "smart_"}, {"voltage", "voltage_kv", "voltage__kv_"},
]


def pairs(groups) -> set:
    return {(sheet, *pair) for sheet, names in groups for pair in combinations(sorted(names), 2)}


def test_known_names_are_joined(spark):
    rows = alignment.align_column_names(spark, tables_dir("sf0.1")).collect()
    assert len({(r.sheet_name, r.column_name) for r in rows}) == len(rows)
    sheets, found = {}, {}
    for r in rows:
        sheets.setdefault(r.sheet_name, set()).add(r.column_name)
        found.setdefault((r.sheet_name, r.meaning), set()).add(r.column_name)
    want = pairs((sheet, names & known) for sheet, names in sheets.items() for known in KNOWN)
    got = pairs((sheet, names) for (sheet, _), names in found.items())
    recall, precision = len(want & got) / len(want), len(want & got) / len(got)
    assert recall > 0.9 and precision > 0.9, (recall, precision, sorted(want - got)[:20], sorted(got - want)[:20])


def test_columns_of_one_sheet_stay_apart(spark):
    # Made up for the test: equal values, but only two of the three names never meet.
    headers = [(1, "S", ["a", "b"]), (2, "S", ["a", "c"]), (3, "S", ["a", "d"])]
    values = [("S", name, str(i)) for name in "abc" for i in range(50)]
    rows = alignment.align_columns(spark.createDataFrame(values, "sheet_name string, column_name string, value string"), spark.createDataFrame(headers, "upload_id long, sheet_name string, names array<string>"))
    assert {r.column_name: (r.meaning, r.n_values) for r in rows.collect()} == {"a": ("a", 50), "b": ("b", 50), "c": ("b", 50), "d": ("d", 0)}
    none = alignment.align_columns(spark.createDataFrame([], "sheet_name string, column_name string, value string"), spark.createDataFrame([], "upload_id long, sheet_name string, names array<string>"))
    assert none.count() == 0

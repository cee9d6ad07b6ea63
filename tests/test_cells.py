from pyspark.sql import functions as F

from sheetlake.functions.cells import render_cell
from sheetlake.functions.sheets import declared_columns, has_value_beyond, last_value

CASES = [
    ("45433", "date", 1900, "2024-05-21 00:00:00"),
    ("45433.5", "date", 1900, "2024-05-21 12:00:00"),
    ("0.0000115740740740741", "date", 1900, "1899-12-30 00:00:01"),
    ("45433.000005787037", "date", 1900, "2024-05-21 00:00:00.500"),
    ("0", "date", 1904, "1904-01-01 00:00:00"),
    ("1", "b", 1900, "true"),
    ("0", "b", 1900, "false"),
    ("438452.832", "n", 1900, "438452.832"),
    ("0.30000000000000004", "n", 1900, "0.30000000000000004"),
    ("  padded ", "s", 1900, "  padded "),
    ("#N/A", "e", 1900, "#N/A"),
    ("cached", "f", 1900, "cached"),
    (None, "f", 1900, None),
    ("stray", None, 1900, None),
]


def test_render_cell(spark):
    df = spark.createDataFrame(CASES, "v string, k string, ds int, want string")
    for row in df.select(render_cell(F.col("v"), F.col("k"), F.col("ds")).alias("got"), "want").collect():
        assert row["got"] == row["want"]


def test_declared_columns(spark):
    cases = [("A1:N2301", 14), ("C7", 3), ("A1:AA10", 27), (None, None), ("A1:XFD1048576", 16384)]
    df = spark.createDataFrame(cases, "d string, want int")
    for row in df.select(declared_columns(F.col("d")).alias("got"), "want").collect():
        assert row["got"] == row["want"]


def test_last_value_tells_values_beyond_a_width(spark):
    lists = [None, [], [None], ["a"], ["a", None], [None, "b", None, None], ["a", "", None], ["a", None, "c"]]
    rows = [(cells, width) for cells in lists for width in (None, -1, 0, 1, 2, 3)]
    df = spark.createDataFrame(rows, "cells array<string>, width int")
    beyond = last_value(F.col("cells")) > F.greatest("width", F.lit(0))
    assert df.where(~beyond.eqNullSafe(has_value_beyond(F.col("cells"), F.col("width")))).count() == 0

"""What header rows look like is learned from the examples alone."""

import pytest

from sheetlake.plans.header_model import header_bounds, header_row_model
from tests.conftest import tables_dir


@pytest.mark.parametrize(("rows", "want"), [([(1, 1.0), (7, 0.5)], (0.5, 1)), ([(4, 0.9), (3, 1.0)], (0.9, 3)), ([], (1.0, 1))])
def test_header_bounds(spark, rows, want):
    assert header_bounds(spark.createDataFrame(rows, "filled int, share double")) == want


def test_cells_are_not_shuffled(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        header_row_model(spark, tables_dir("sf0.001")).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node]
    assert exchanges and not any("cells#" in node for node in exchanges)

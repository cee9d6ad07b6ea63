"""Each query against SQL over the same tables in DuckDB, on sf0.01 and on the odd tables."""

import importlib

import pytest

from tests.compare import assert_same
from tests.conftest import tables_dir


def test_copy_groups_match_sql_at_larger_scale(spark):
    from sheetlake.plans import copies

    root = tables_dir("sf0.1")
    assert_same(copies.workbook_copy_groups(spark, root), root, copies.WORKBOOK_COPY_GROUPS_SQL)


def test_nonempty_sheets_matches_sql(spark):
    from sheetlake.plans import headers, landing

    root = tables_dir("odd")
    assert_same(headers.nonempty_sheets(spark, root), root, landing.NONEMPTY_SHEETS_SQL)

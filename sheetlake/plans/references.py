"""Which columns of the current asset sheets refer to assets of which sheets.

A column refers to a sheet name if it holds ids of that sheet's assets.  Rows are first counted per
column and value, so a value that fills millions of rows costs no more in the join than one that
occurs once; the join then makes no more rows than it finds pairs of a column's value and a sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.plans.current import KEY_COLUMN, LATEST_UPLOADS_CTE, sql_named_values_cte
from sheetlake.plans.profiles import COLUMN_KEY, current_values
from sheetlake.session import written_once
from sheetlake.sources.tables import Tables


def find_references(values: DataFrame) -> DataFrame:
    """References among ``values`` (sheet_name, column_name, value), one row for each value of a data row.

    One row per column and sheet name of which it has ids: how many of the column's distinct values
    and of its rows are found there, and how many found values belong to several rows of that sheet.
    """
    counts = written_once(
        values.where("value is not null").groupBy(*COLUMN_KEY, "value").agg(F.count("*").alias("n")), "column-values"
    )
    is_id = F.col("column_name") == KEY_COLUMN
    ids = counts.where(is_id).select("value", F.col("sheet_name").alias("to_sheet_name"), F.col("n").alias("n_assets"))
    others = counts.where(~is_id)
    totals = others.groupBy(*COLUMN_KEY).agg(F.count("*").alias("n_values"), F.sum("n").alias("n_rows"))
    found = others.join(ids, "value").groupBy(*COLUMN_KEY, "to_sheet_name").agg(
        F.count("*").alias("n_found"), F.count_if(F.col("n_assets") > 1).alias("n_ambiguous"), F.sum("n").alias("n_rows_found")
    )
    return found.join(totals, COLUMN_KEY).select(
        *COLUMN_KEY, "to_sheet_name", "n_values", "n_found", "n_ambiguous", "n_rows", "n_rows_found"
    )


def asset_references(spark: SparkSession, root: str) -> DataFrame:
    """References between the current asset sheets, sheets of one name taken together across workbooks."""
    return find_references(current_values(Tables(spark, root)))


ASSET_REFERENCES_SQL = "WITH " + sql_named_values_cte(LATEST_UPLOADS_CTE) + """,
filled AS (SELECT sheet_name, column_name, value FROM cvalues WHERE value IS NOT NULL),
ids AS (
  SELECT sheet_name AS to_sheet_name, value, count(*) AS n_assets FROM filled WHERE column_name = 'asset_id' GROUP BY 1, 2),
totals AS (
  SELECT sheet_name, column_name, count(DISTINCT value) AS n_values, count(*) AS n_rows
  FROM filled WHERE column_name <> 'asset_id' GROUP BY 1, 2)
SELECT f.sheet_name, f.column_name, i.to_sheet_name, any_value(t.n_values) AS n_values, count(DISTINCT f.value) AS n_found,
       count(DISTINCT CASE WHEN i.n_assets > 1 THEN f.value END) AS n_ambiguous, any_value(t.n_rows) AS n_rows, count(*) AS n_rows_found
FROM filled f JOIN ids i ON i.value = f.value JOIN totals t ON t.sheet_name = f.sheet_name AND t.column_name = f.column_name
GROUP BY 1, 2, 3
"""

"""Access to the raw tables of the landing store, by name, under one folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads stay lazy so that
Catalyst prunes columns and pushes filters into the scan of each query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sheetlake.session import ship_package

TABLE_NAMES = (
    "workbook_uploads",
    "workbook_sheets",
    "sheet_rows",
    "manifest_entries",
    "landed_objects",
    "asset_classes",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the raw tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ship_package(spark)

    @cached_property
    def workbook_uploads(self) -> DataFrame:
        return read_table(self.spark, self.root, "workbook_uploads")

    @cached_property
    def workbook_sheets(self) -> DataFrame:
        return read_table(self.spark, self.root, "workbook_sheets")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return read_table(self.spark, self.root, "sheet_rows")

    @cached_property
    def manifest_entries(self) -> DataFrame:
        return read_table(self.spark, self.root, "manifest_entries")

    @cached_property
    def landed_objects(self) -> DataFrame:
        return read_table(self.spark, self.root, "landed_objects")

    @cached_property
    def asset_classes(self) -> DataFrame:
        return read_table(self.spark, self.root, "asset_classes")

"""Learn which differently named columns of the asset sheets mean the same.

Workbooks call one thing ``Length (m)``, ``LENGTH`` or ``Länge (m)``.  Two facts give such columns away:
their values look alike, and no sheet has both.

Each column gets a sketch of what its values look like: numbers by size, dates by year, other texts with
their digits masked, all hashed into a fixed number of buckets.  Sketches are compared between columns of
sheets of one name, where likeness means most, and each pair of names is judged by all such sheets
together.  Names are then joined into groups, most alike first, as long as no sheet holds two of a group.

Only the sketches are made from cells, by counting; the rest works on column names.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.plans.current import CurrentSheets, long_values
from sheetlake.session import scratch_dir
from sheetlake.sources.tables import Tables

BUCKETS = 1024
MIN_LIKENESS = 0.6
RESULT = "sheet_name string, column_name string, meaning string, likeness double, n_sheets long, n_values long"


def looks(value: Column) -> Column:
    """What a value looks like: the size of a number, the year of a date, or a text with masked digits."""
    number = value.try_cast("double")
    size = F.concat(F.lit("n"), F.floor(F.log2(F.abs(number) + 1) * 2).cast("string"))
    year = F.regexp_extract(value, r"^(\d{4})-\d\d-\d\d \d\d:\d\d:\d\d", 1)
    return F.when(number.isNotNull(), size).when(year != "", F.concat(F.lit("d"), year)).otherwise(F.regexp_replace(F.lower(F.trim(value)), r"\d+", "9"))


def column_sketches(values: DataFrame) -> DataFrame:
    """``sheet_name, column_name, bucket, n`` from ``values`` (sheet_name, column_name, value)."""
    bucket = F.pmod(F.xxhash64(looks(F.col("value"))), F.lit(BUCKETS))
    return values.where("value is not null").groupBy("sheet_name", "column_name", bucket.alias("bucket")).agg(F.count("*").alias("n"))


def name_pairs(sketches: DataFrame) -> DataFrame:
    """``a, b, likeness`` of names that occur in sheets of one name: the overlap of their sketches, from 0 to 1."""
    totals = sketches.groupBy("sheet_name", "column_name").agg(F.sum("n").alias("total"))
    shares = sketches.join(totals, ["sheet_name", "column_name"]).withColumn("root", F.sqrt(F.col("n") / F.col("total")))

    def sides(df: DataFrame, *columns: str) -> list[DataFrame]:
        return [df.select("sheet_name", F.col("column_name").alias(side), *[F.col(c).alias(f"{c}_{side}" if c != "bucket" else c) for c in columns]) for side in "ab"]

    a, b = sides(shares, "bucket", "root")
    overlap = a.join(b, ["sheet_name", "bucket"]).where("a < b").groupBy("sheet_name", "a", "b").agg(F.sum(F.col("root_a") * F.col("root_b")).alias("overlap"))
    a, b = sides(totals, "total")
    pairs = a.join(b, "sheet_name").where("a < b").join(overlap, ["sheet_name", "a", "b"], "left").withColumn("weight", F.least("total_a", "total_b"))
    return pairs.groupBy("a", "b").agg((F.sum(F.coalesce("overlap", F.lit(0.0)) * F.col("weight")) / F.sum("weight")).alias("likeness"))


def join_names(columns: pd.DataFrame, pairs: pd.DataFrame, min_likeness: float) -> pd.DataFrame:
    """Group the names of one kind of sheet; ``pairs`` has a, b, likeness and whether a sheet has both."""
    group = {name: [name] for name in columns["column_name"]}
    likeness, apart = {}, set()
    for a, b, alike, together in pairs[["a", "b", "likeness", "together"]].itertuples(index=False):
        likeness[a, b] = likeness[b, a] = alike
        if together:
            apart |= {(a, b), (b, a)}
    for a, b, *_ in pairs.sort_values(["likeness", "a", "b"], ascending=[False, True, True])[["a", "b"]].itertuples(index=False):
        one, other = group[a], group[b]
        across = [(x, y) for x in one for y in other]
        if one is other or any(p in apart for p in across) or sum(likeness.get(p, 0.0) for p in across) < min_likeness * len(across):
            continue
        one.extend(other)
        for name in other:
            group[name] = one
    known = dict(zip(columns["column_name"], columns["n_sheets_anywhere"]))
    meaning = {name: min(names, key=lambda x: (-known[x], x)) for name, names in group.items()}
    columns["meaning"] = columns["column_name"].map(meaning)
    columns["likeness"] = [1.0 if name == meaning[name] else likeness.get((name, meaning[name]), 0.0) for name in columns["column_name"]]
    return columns[[field.split()[0] for field in RESULT.split(", ")]]


def align_columns(values: DataFrame, headers: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """``sheet_name, column_name, meaning, likeness, n_sheets, n_values`` for every column name.

    ``headers`` has the ``names`` of each sheet.  ``meaning`` is the most widespread name among those that mean
    the same, and ``likeness`` how much a column's values look like that one's.  Columns without any value keep
    their own name.
    """
    work = scratch_dir(values.sparkSession, "alignment")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return df.sparkSession.read.parquet(f"{work}/{name}")

    sketches = written(column_sketches(values), "sketches")
    headers = written(headers.select("upload_id", "sheet_name", "names"), "headers")

    listed = headers.select("sheet_name", F.explode("names").alias("column_name"))
    everywhere = listed.groupBy("column_name").agg(F.count("*").alias("n_sheets_anywhere"))
    counts = sketches.groupBy("sheet_name", "column_name").agg(F.sum("n").alias("n_values"))
    columns = listed.groupBy("sheet_name", "column_name").agg(F.count("*").alias("n_sheets")).join(everywhere, "column_name")
    columns = columns.join(counts, ["sheet_name", "column_name"], "left").na.fill(0, ["n_values"])

    both = headers.select("names", F.explode("names").alias("a")).select("a", F.explode("names").alias("b")).where("a < b").distinct()
    pairs = name_pairs(sketches).join(both.withColumn("together", F.lit(True)), ["a", "b"], "left").na.fill(False, ["together"])
    a, b = (columns.select("sheet_name", F.col("column_name").alias(side)) for side in "ab")
    local = written(a.join(b, "sheet_name").where("a < b").join(pairs, ["a", "b"]), "pairs")

    def join_sheet(columns: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        return join_names(columns, pairs, min_likeness)

    # A group holds the column names of one kind of sheet, never its cells.
    return columns.groupBy("sheet_name").cogroup(local.groupBy("sheet_name")).applyInPandas(join_sheet, RESULT)


def align_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Find out which column names of the current asset sheets mean the same."""
    current = CurrentSheets(Tables(spark, root))
    return align_columns(long_values(current.data()), current.headers)

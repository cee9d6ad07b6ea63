"""Which asset class does a sheet hold?  Learned from correctly named sheets, proposed for all others.

A sheet is described by the first word of the values in each of its columns: how large a share of the
column's rows starts with it.  Ids, ratings and conductors start alike within a class.  A class expects
the mean shares of its sheets, pulled towards the mean of all classes by ``PRIOR_SHEETS``, so that a word
which a class with few sheets happens to lack says little.  The proposed class is the one under which an
average row of the sheet is likeliest.

Names of sheets only label what is learned from; renaming a sheet can't change its proposal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.plans.current import SHEET_KEY, all_rows, data_rows, key_headers, long_values
from sheetlake.plans.uploads import current_uploads
from sheetlake.session import written_once
from sheetlake.sources.tables import Tables

FEATURE = ["column_name", "word"]
#: How many sheets of the mean of all classes each class counts beside its own.
PRIOR_SHEETS = 1.0


def sheet_features(values: DataFrame) -> DataFrame:
    """``upload_id, sheet_name, column_name, word, share`` of data row values; no letters make an empty word."""
    word = F.lower(F.coalesce(F.regexp_extract("value", r"^\P{L}*(\p{L}+)", 1), F.lit("")))
    counts = values.groupBy(*SHEET_KEY, "column_name", word.alias("word")).agg(F.count("*").alias("n"))
    # Every column of a sheet has all of the sheet's rows.
    rows = counts.where("column_name = 'asset_id'").groupBy(*SHEET_KEY).agg(F.sum("n").alias("n_rows"))
    return counts.join(rows, SHEET_KEY).select(*SHEET_KEY, *FEATURE, (F.col("n") / F.col("n_rows")).alias("share"))


def propose_classes(known: DataFrame, unknown: DataFrame) -> DataFrame:
    """``upload_id, sheet_name, class_code, confidence`` for the sheets of ``unknown``.

    Both have the columns of ``sheet_features``; ``known`` also has each sheet's class_code.  Equally
    likely classes go by their code.  Without known sheets there are no rows.
    """
    # At most one row for each asset class.
    sizes = known.groupBy("class_code").agg(F.count_distinct(*SHEET_KEY).alias("n")).orderBy("class_code").collect()
    if not sizes:
        return unknown.select(*SHEET_KEY, F.lit("").alias("class_code"), F.lit(0.0).alias("confidence")).limit(0)
    per_class = known.groupBy("class_code", *FEATURE).agg(F.sum("share").alias("own"))
    overall = per_class.groupBy(*FEATURE).agg((F.sum("own") / sum(r.n for r in sizes)).alias("mean"))
    # ln((own + prior * mean) / (n + prior)), taken apart so that only words which a class has need a row.
    gains = per_class.join(overall, FEATURE).select(*FEATURE, "class_code", F.log1p(F.col("own") / (PRIOR_SHEETS * F.col("mean"))).alias("gain"))
    gained = unknown.join(gains, FEATURE).groupBy(*SHEET_KEY, "class_code").agg(F.sum(F.col("share") * F.col("gain")).alias("gained"))
    weights = unknown.join(overall, FEATURE, "left").groupBy(*SHEET_KEY).agg(F.sum(F.when(F.col("mean").isNotNull(), F.col("share")).otherwise(0.0)).alias("weight"))
    classes = F.array(*[F.struct(F.lit(r.class_code).alias("class_code"), F.log(F.lit(r.n + PRIOR_SHEETS)).alias("size")) for r in sizes])
    scores = weights.select("*", F.inline(classes)).join(gained, [*SHEET_KEY, "class_code"], "left")
    # Rounded, since sums in another order differ in their last digits.
    score = F.round(F.coalesce("gained", F.lit(0.0)) - F.col("weight") * F.col("size"), 9)
    ranked = F.array_sort(F.collect_list(F.struct((-score).alias("cost"), "class_code")))
    total = F.aggregate("ranked", F.lit(0.0), lambda s, r: s + F.exp(F.col("ranked")[0]["cost"] - r["cost"]))
    best = scores.groupBy(*SHEET_KEY).agg(ranked.alias("ranked"))
    return best.select(*SHEET_KEY, F.col("ranked")[0]["class_code"].alias("class_code"), (1 / total).alias("confidence"))


def sheet_class_model(spark: SparkSession, root: str) -> DataFrame:
    """A proposed asset class for every current sheet with assets whose name is no class code."""
    t = Tables(spark, root)
    # The class table is fixed and small (one row per asset class), so it is broadcast.
    classes = F.broadcast(t.asset_classes.select("class_code", F.col("class_code").alias("sheet_name")))
    current = current_uploads(t.workbook_uploads).select("upload_id", F.lit(True).alias("is_current"))
    rows = all_rows(t)
    headers = key_headers(rows).join(classes, "sheet_name", "left").join(current, "upload_id", "left")
    headers = written_once(headers.where("class_code is not null or is_current"), "class-headers")
    features = sheet_features(long_values(data_rows(rows, headers)))
    features = written_once(features.join(headers.select(*SHEET_KEY, "class_code"), SHEET_KEY), "class-features")
    return propose_classes(features.where("class_code is not null"), features.where("class_code is null").drop("class_code"))

"""Where is the header row?  Learned from past manifests, proposed for uncovered sheets.

Training examples are the header rows that manifest entries actually used (entries of valid
manifests whose sheet exists, header as promote_header finds it).  Two rules are learned:

* by sheet name: the most frequent header row number among entries for sheets of the same
  normalized name (upper case, spaces and ``-`` as ``_``), with its support;
* by row shape: the smallest share of text cells among used header rows (their non-null
  cells) and the smallest number of non-null cells; a row at least that text-like is a
  header candidate, and the first candidate of a sheet is proposed.

The name rule is used only where the row it names is itself a header candidate, so a sheet
that gained a title row falls back to the shape rule.

Proposals cover the current sheets that no manifest entry names (path and sheet exact).
The name rule wins when it has support; otherwise the shape rule is used.  Every step is an
aggregate or a join keyed by sheet, so no sheet's rows are ever gathered in one place.  Rows are joined by
their shape alone, never with their cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.plans.headers import ENTRY_KEY, header_rows, readable_entries
from sheetlake.plans.uploads import current_uploads
from sheetlake.sources.tables import Tables


def _name_key(col):
    return F.upper(F.regexp_replace(col, "[ -]", "_"))


def _shape(cells, kinds):
    filled = F.size(F.filter(cells, lambda x: x.isNotNull()))
    text = F.size(F.filter(F.arrays_zip(cells.alias("v"), kinds.alias("k")), lambda z: z["v"].isNotNull() & (z["k"] == "s")))
    return filled, F.when(filled > 0, text / filled).otherwise(F.lit(0.0))


def header_bounds(examples: DataFrame) -> tuple[float, int]:
    """Smallest share of text cells and smallest number of cells among used header rows (share, filled).

    Without examples, a header has text cells only.  An empty row is never one.
    """
    bounds = examples.agg(F.min("share").alias("share"), F.min("filled").alias("filled")).first()
    return 1.0 if bounds["share"] is None else bounds["share"], bounds["filled"] or 1


def header_row_model(spark: SparkSession, root: str) -> DataFrame:
    """Proposed header rows for current sheets no manifest covers, with the rule that chose them."""
    t = Tables(spark, root)
    used = header_rows(t, readable_entries(t)).select(*ENTRY_KEY, "upload_id", "sheet_name", "header_row")
    filled, share = _shape(F.col("cells"), F.col("kinds"))
    shapes = t.sheet_rows.select("upload_id", "sheet_name", "row_index", filled.alias("filled"), share.alias("share"))
    examples = used.join(
        shapes.withColumnRenamed("row_index", "header_row"), ["upload_id", "sheet_name", "header_row"]
    ).select("sheet_name", "header_row", "filled", "share")
    by_name = (
        examples.groupBy(_name_key(F.col("sheet_name")).alias("name_key"), "header_row")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("name_key")
        .agg(F.max(F.struct("n", F.negative("header_row").alias("neg"))).alias("best"), F.sum("n").alias("support"))
        .select("name_key", (-F.col("best.neg")).alias("name_row"), F.col("support").cast("long").alias("support"))
    )
    min_share, min_filled = header_bounds(examples)

    cur = shapes.join(current_uploads(t.workbook_uploads).select("upload_id", "path"), "upload_id")
    covered = t.manifest_entries.select(F.col("input_path").alias("path"), "sheet_name").distinct()
    sheets = cur.select("upload_id", "path", "sheet_name").distinct().join(covered, ["path", "sheet_name"], "left_anti")
    header_like = cur.join(sheets.select("upload_id", "sheet_name"), ["upload_id", "sheet_name"], "left_semi").where(
        (F.col("filled") >= F.lit(min_filled)) & (F.col("share") >= F.lit(min_share))
    )
    candidates = header_like.groupBy("upload_id", "sheet_name").agg(F.min("row_index").alias("shape_row"))
    stored = header_like.select("upload_id", "sheet_name", "row_index")
    named = sheets.withColumn("name_key", _name_key(F.col("sheet_name"))).join(by_name, "name_key", "left")
    named_ok = named.join(
        stored.withColumnRenamed("row_index", "name_row"), ["upload_id", "sheet_name", "name_row"], "left_semi"
    ).select("upload_id", "sheet_name", F.lit(True).alias("name_row_stored"))
    out = (
        named.join(named_ok, ["upload_id", "sheet_name"], "left")
        .join(candidates, ["upload_id", "sheet_name"], "left")
    )
    use_name = F.col("name_row").isNotNull() & F.coalesce(F.col("name_row_stored"), F.lit(False))
    return out.select(
        "path", "sheet_name", "upload_id",
        F.when(use_name, F.col("name_row")).otherwise(F.col("shape_row")).cast("int").alias("proposed_header_row"),
        F.when(use_name, "by_sheet_name").when(F.col("shape_row").isNotNull(), "by_row_shape").alias("method"),
        F.when(use_name, F.col("support")).otherwise(F.lit(0)).cast("long").alias("support"),
    ).where(F.col("method").isNotNull())

"""Mix sources to target weights along a low-discrepancy schedule.

Each source's documents are put in a random but repeatable order and read as one stream of words,
again from the start when it ends.  The stream is cut into blocks of equal length.  The mix is a row
of slots: slot n belongs to the source in whose share of [0, 1) the point n * golden ratio (modulo 1)
falls.  Such points fill the interval evenly at any length, so every stretch of the mix has each
source close to its share.  A source's k-th slot takes its k-th block.

A source's stream positions come from two levels of sums (over hash ranges, then within one), so that
even a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.text import documents, numbered_rows, stage, text_bytes, text_chunks, whole_text, word_count, word_spans

MAX_REPEATS = 3
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
#: Hash ranges that a source's documents are dealt to.
RANGES = 4096
#: Cells of [0, 1) by which slots find their source's share with an equality join.
CELLS = 4096


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source, source_no, source_size, target`` from ``sizes`` (source, size).

    Sources in code-point order, a missing one last, weigh 1, 2, 3, 1, ... and share all words by
    weight.  No target exceeds ``max_repeats`` times its source's size; what is over goes to the
    others by weight.  So each target is the smaller of that limit and weight times one common
    level, and the level is found by going through the sources in the order in which they fill up.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = ranked.withColumn("weight", F.col("source_no") % 3 + 1).withColumn("most", max_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    # Beyond the last source that fills up, the level stays the same; the first such is the smallest.
    common = F.coalesce(F.min_by(fits, F.when(fits.isNotNull(), F.struct(F.col("most") / F.col("weight"), "source_no"))).over(everything), F.lit(0.0))
    return level.select("source", "source_no", "source_size", F.least(F.col("most").cast("double"), common * F.col("weight")).alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, source_no, block``: which block each slot of the mix takes."""
    needed = targets.select("source_no", F.ceil(F.round("target") / block_words).cast("long").alias("blocks")).where("blocks > 0")
    slots = needed.agg(F.sum("blocks")).first()[0] or 0
    upto = F.sum("blocks").over(Window.orderBy("source_no"))
    shares = needed.select("source_no", "blocks", ((upto - F.col("blocks")) / slots).alias("low"), (upto / slots).alias("high")) if slots else needed.selectExpr("*", "0D low", "0D high")
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    shares = shares.withColumn("cell", F.explode(cells))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("point"))
    placed = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(shares, "cell").where("low <= point and point < high")
    # Rank a source's slots: first over stretches of the mix, then within one.
    placed = placed.withColumn("stretch", F.expr(f"slot div {1 << 16}"))
    stretches = placed.groupBy("source_no", "stretch").count()
    earlier = stretches.select("source_no", "stretch", (F.sum("count").over(Window.partitionBy("source_no").orderBy("stretch")) - F.col("count")).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot")) - 1
    ranked = placed.withColumn("within", within).join(earlier, ["source_no", "stretch"])
    return ranked.select("slot", "source_no", (F.col("earlier") + F.col("within")).alias("block"))


def mix_pieces(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: ``slot, source_no, block, at, id, repeat, first_word, n_words``.

    ``at`` is the piece's first word within its block.  ``sizes`` has id, source_no and size.  A source's pieces add up to its target, rounded to
    words.  The last few blocks of a source that the points leave without a slot follow after all
    slots (``slot`` is null).
    """
    order = F.xxhash64("id", F.lit(seed))
    dealt = sizes.where("size > 0").select("id", "source_no", "size", order.alias("draw")).withColumn("range", F.pmod("draw", F.lit(RANGES)))
    ranges = dealt.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
    before = ranges.select("source_no", "range", (F.sum("words").over(Window.partitionBy("source_no").orderBy("range")) - F.col("words")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("source_no", "range").orderBy("draw", "id")) - F.col("size")
    placed = dealt.withColumn("within", within).join(before, ["source_no", "range"]).join(targets.drop("source"), "source_no")
    taken = F.round("target").cast("long")
    passes = placed.withColumn("taken", taken).withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
    start = F.col("repeat") * F.col("source_size") + F.col("before") + F.col("within")
    passes = passes.withColumn("start", start).withColumn("end", F.least(F.col("start") + F.col("size"), "taken")).where("start < end")
    cut = passes.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    pieces = cut.select("source_no", "block", (first - F.col("block") * block_words).alias("at"), "id", "repeat", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words"))
    return pieces.join(schedule(targets, block_words), ["source_no", "block"], "left")


def place_in_mix() -> Column:
    """What the pieces are sorted by: slots in order, then the blocks without one."""
    return F.struct(F.col("slot").isNull().alias("no_slot"), "slot", "source_no", "block", "at")


def plan_mix(rows: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Sizes and targets of ``numbered_rows`` (``id, doc_id, size, source_no, source_size, target``), and the pieces."""
    facts = stage(rows.select("id", "row.doc_id", "row.source", word_count(F.col("row.text")).alias("size")), "sizes")
    targets = stage(source_targets(facts), "targets")
    named = targets.withColumnRenamed("source", "same_source")
    sizes = facts.join(named, F.col("source").eqNullSafe(F.col("same_source"))).drop("source", "same_source")
    return sizes, mix_pieces(sizes.select("id", "source_no", "size"), targets, block_words)


def mix_amounts(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, first_slot``: how many of its words the mix takes from each row.

    ``first_slot`` is the first slot of the mix that has words of the row, null if none has.
    """
    sizes, pieces = plan_mix(numbered_rows(docs))
    taken = pieces.groupBy("id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return sizes.join(taken, "id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each of a text's ``pieces`` (place, repeat, first_word, n_words), with its stretch of the text."""
    for batch in text_chunks(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, _, first = word_spans(data, offsets)
        starts = np.append(starts, len(data))
        pieces = batch.column("pieces")
        text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
        place, repeat, first_word, n_words = pieces.flatten().flatten()
        low = first[text] + first_word.to_numpy()
        high = low + n_words.to_numpy()
        begin = np.where(low == first[text], offsets[text], starts[low])
        end = np.where(high == first[text + 1], offsets[text + 1], starts[high])
        cut = pa.array([data[b:e].tobytes().decode() for b, e in zip(begin.tolist(), end.tolist())], pa.string())
        ids, sources = (batch.column(c).take(pa.array(text)) for c in ("doc_id", "source"))
        yield pa.RecordBatch.from_arrays([place, ids, sources, repeat, first_word, n_words, cut], ["place", "doc_id", "source", "repeat", "first_word", "n_words", "text"])


def mixed_texts(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixed text in slot order: ``slot, doc_id, source, repeat, first_word, n_words, text``.

    A slot's block is one row or several, one for each document that it has words of.  White space
    stays with the word before it, so the pieces of a document add up to its text.
    """
    rows = numbered_rows(docs)
    _, pieces = plan_mix(rows, block_words)
    cuts = pieces.groupBy("id").agg(F.collect_list(F.struct(place_in_mix().alias("place"), "repeat", "first_word", "n_words")).alias("pieces"))
    texts = rows.select("id", F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.source").cast("string").alias("source"), whole_text("row.text").alias("text"))
    place = "struct<no_slot: boolean, slot: long, source_no: int, block: long, at: long>"
    schema = f"place {place}, doc_id long, source string, repeat int, first_word long, n_words long, text string"
    cuts = cuts.withColumn("pieces", F.col("pieces").cast(f"array<struct<place: {place}, repeat: int, first_word: long, n_words: long>>"))
    cut = texts.join(cuts, "id").select("doc_id", "source", "text", "pieces").mapInArrow(cut_texts, schema)
    return cut.orderBy("place").select("place.slot", "doc_id", "source", "repeat", "first_word", "n_words", "text")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them, up to three times.

    They are sorted by the slot in which they begin.  Whole rows are returned, also for the one
    document of a source at which its target is reached.
    """
    rows = numbered_rows(docs)
    _, pieces = plan_mix(rows)
    copies = pieces.groupBy("id", "repeat").agg(F.min(place_in_mix()).alias("place"))
    return rows.join(copies, "id").orderBy("place").select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes from each: ``mix_amounts`` of the documents table."""
    return mix_amounts(documents(spark, root))

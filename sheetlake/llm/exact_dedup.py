"""Exact duplicates by deterministic block naming.

Texts count as equal when they agree after all ASCII white space is deleted.  Each text is cut into
fixed-size blocks.  A block's name is an integer: the smallest doc_id that has the same characters
at the same place.  Neighbouring pairs of names are then named in the same way, again and again,
until one name stands for each whole text.  Names come from comparing the characters themselves, so
two different texts never share one, however many texts there are.

A part that no other text has is named by its own doc_id, so only the names of shared parts are
looked up.  All steps are grouped sums and joins; a group's rows are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.text import WHITE_SPACE, documents, numbered_rows, stage, whole_text

BLOCK_CHARS = 4096


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def name_texts(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(id, name)`` for ``texts`` (id, text): equal texts, and only these, share a name.

    Each round halves the names of a text, so their number grows with the logarithm of the
    longest text.  An empty text is one empty block.
    """
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    parts = texts.select("id", F.posexplode(blocks).alias("place", "left")).withColumn("right", F.lit(None).cast("string"))
    while True:
        # The same document holds one part at each place, so its id names that part alone.
        same = ["place", "left", "right"]
        names = parts.groupBy([F.col(c).alias(f"same_{c}") for c in same]).agg(F.min("id").alias("name"), F.count("*").alias("n")).where("n > 1").drop("n")
        matched = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in same]
        named = stage(parts.join(names, matched, "left").select("id", "place", F.coalesce("name", "id").alias("name")), "names")
        if named.where("place > 0").isEmpty():
            return named.select("id", "name")
        side = F.col("place") % 2
        parts = named.groupBy("id", F.expr("place div 2").cast("int").alias("place")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"), F.max(F.when(side == 1, F.col("name"))).alias("right")
        )
        parts = stage(parts, "pairs")


def row_groups(rows: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``copy_groups`` of ``numbered_rows``, with each row's ``id``."""
    text = without_white_space(whole_text("row.text"))
    facts = rows.select("id", F.col("row.doc_id").alias("doc_id"), F.sha2(text, 256).alias("digest"), (-F.length(whole_text("row.text"))).alias("minus_chars"))
    names = name_texts(rows.select("id", text.alias("text")), block_chars)
    named = stage(facts.join(names, "id"), "named-texts")
    groups = named.groupBy("name").agg(F.min(F.struct("minus_chars", "id", "doc_id")).alias("best"), F.count("*").alias("group_size"))
    return named.join(groups, "name").select(
        "id", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("id") == F.col("best.id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def copy_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Of equal texts, the one with the most characters before white space was deleted stays, and of
    these the one with the smallest doc_id.  A missing text is an empty one.  Rows that share a
    doc_id or have none are judged each by its own text.
    """
    return row_groups(numbered_rows(docs), block_chars).drop("id")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row keeps; all columns stay as they are."""
    rows = numbered_rows(docs)
    return rows.join(row_groups(rows).where("not kept").select("id"), "id", "left_anti").select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Find the exact copies among all documents: ``copy_groups`` of the documents table."""
    return copy_groups(documents(spark, root))


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY plain) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       sha256(plain) AS text_sha256
FROM texts
WINDOW w AS (PARTITION BY plain ORDER BY n_chars DESC, doc_id)
"""

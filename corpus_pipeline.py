"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) and returns a DataFrame.  ``run`` applies them in
order to the documents table, writing each result to the session's shared scratch folder, so that a
lost executor repeats at most one stage's work.

All stages but the last keep the columns as they are, and an empty table gives an empty one.  Rows that
share a doc_id or have none are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.llm.exact_dedup import drop_exact_copies
from sheetlake.llm.packing import pack_documents
from sheetlake.llm.quality_classifier import keep_good, quality_weights
from sheetlake.llm.simhash_dedup import drop_near_copies
from sheetlake.llm.source_mix import mixed_documents
from sheetlake.llm.text import documents, stage
from sheetlake.session import ship_package


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects.

    Every row is judged by its own text; empty and missing texts get the score of a text without words.
    """
    ship_package(spark)
    return keep_good(docs, quality_weights(docs, sf_dir))


def keep_one_of_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the longest with its white space, then the smallest doc_id.

    Empty and missing texts are equal to each other.
    """
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Texts are near copies if their fingerprints differ in at most 4 bits, directly or through others; copies
    with more changes than that stay.
    """
    ship_package(spark)
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its target, small sources up to three times.

    A missing source is a source of its own.  Texts without words aren't taken.
    """
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences, one row each.  Repeated rows are packed as often as they occur."""
    ship_package(spark)
    return pack_documents(docs)


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("exact dedup", keep_one_of_exact_copies),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

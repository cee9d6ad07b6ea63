"""SimHash near-duplicates by multi-index hashing.

A fingerprint has a bit set where more than half of the text's shingle hashes have it set.  To find
all fingerprints within a few bits of each other, the 64 bits are cut into segments.  Two
fingerprints that differ in at most ``max_bits`` bits differ in at most ``max_bits // segments``
bits of some segment.  So every fingerprint looks up, for each segment, all values in that small
Hamming ball around its own, and each match is verified on all 64 bits.  No close pair is missed.

Equal fingerprints are looked up once, whatever the number of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.components import connected_components
from sheetlake.llm.text import documents, numbered_rows, stage, text_chunks, whole_text

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; words are lower-cased (A-Z only) and joined by one space."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in zip(starts, last)), "<u8", len(last))
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        set_bits += np.unpackbits(hashes[k : k + 4096].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit integer; no words give 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            prints = np.array([simhash(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of the distinct ``fingerprint`` values that differ in at most
    ``max_bits`` bits."""
    bounds = [64 * k // segments for k in range(segments + 1)]
    keys, probes = [], []
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys.append(F.struct(F.lit(k).alias("segment"), part.alias("value")))
        ball = [sum(1 << i for i in bits) for n in range(max_bits // segments + 1) for bits in combinations(range(high - low), n)]
        probes += [F.struct(F.lit(k).alias("segment"), part.bitwiseXOR(F.lit(m)).alias("value")) for m in ball]
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*keys)))
    asked = prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*probes)))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return asked.join(table, (asked["segment"] == table["segment"]) & (asked["value"] == table["value"]) & close).select("a", "b").distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest doc_id that can be reached over links between fingerprints
    that differ in at most ``max_bits`` bits.  The fingerprint is given as 16 hex digits.  Texts
    without words have fingerprint zero and are linked like any other.  Every row gives a row.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    # Components of fingerprints, named by their smallest doc_id.
    member = distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn("component_id", F.coalesce("component_id", "fingerprint"))
    names = member.groupBy("component_id").agg(F.min("first_id").alias("smallest"))
    named = member.join(names, "component_id").select("fingerprint", F.col("smallest").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest doc_id.

    All columns stay as they are.  Rows that share a doc_id or have none are judged each by its own text.
    """
    rows = numbered_rows(docs)
    groups = near_copy_groups(rows.select(F.col("id").alias("doc_id"), "row.text"), shingle_words, max_bits)
    return rows.join(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("id")), "id", "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Find the near copies among all documents: ``near_copy_groups`` of the documents table."""
    return near_copy_groups(documents(spark, root))

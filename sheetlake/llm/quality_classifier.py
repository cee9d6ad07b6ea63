"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

A text is cut into runs of word characters and runs of marks; single runs and neighbouring pairs
are hashed into a fixed number of buckets.  Training reads a bounded, evenly drawn sample of the
labelled texts (``sample_rows``), split over a few tasks whose weights are averaged.  Scoring is one
sparse dot product a text, in the tasks that read the texts: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.text import byte_sums, documents, mix, span_hashes, text_bytes, text_chunks, whole_text
from sheetlake.sources.tables import read_table

#: A run of marks or of word characters (letters, digits, any non-ASCII byte); white space is 0.
_KIND = np.full(256, 2, np.uint8)
_KIND[[32, *range(9, 14)]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The hash of every pair that only repeats a run.
REPEATED = np.uint64(1 << 63)


@dataclass(frozen=True)
class Training:
    """``sample_rows`` bounds the labelled texts that are learned from, whatever their number."""

    sample_rows: int = 12_000
    shards: int = 4
    epochs: int = 4
    bucket_bits: int = 18
    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.1


def ngram_buckets(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all texts' runs and pairs of runs, and where each text's buckets start."""
    data, offsets = text_bytes(texts)
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = _KIND[data]
    edge = kind[1:] != kind[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    if len(edges) < 2:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts + 1] > 0
    starts, ends = starts[real], ends[real]
    runs = span_hashes(byte_sums(_LOWER[data]), starts, ends)
    first = np.searchsorted(starts, offsets)
    begins = np.zeros(len(runs) + 1, bool)
    begins[first] = True
    pairs = mix(runs[:-1] * np.uint64(3) + runs[1:]) if len(runs) else runs
    # A run that comes again at once, or after one other, makes the same pair whatever it says.
    again = runs[:-1] == runs[1:]
    again[:-1] |= (runs[:-2] == runs[2:]) & ~begins[2:-1]
    pairs[again] = REPEATED
    # Runs and pairs take turns; a text's last run has no pair and stands for itself twice.
    both = np.repeat(runs, 2)
    both[1:-1:2] = pairs
    last = first[1:][first[1:] > first[:-1]] - 1
    both[2 * last + 1] = runs[last]
    return (both >> np.uint64(64 - bucket_bits)).astype(np.int64), 2 * first


def train_shard(texts: pa.Array, labels: np.ndarray, options: Training) -> np.ndarray:
    """Bucket weights after ``epochs`` passes of per-coordinate FTRL-proximal updates."""
    z, n = np.zeros((2, (1 << options.bucket_bits) + 1))

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * options.l1 - z[i]
        return np.where(np.abs(z[i]) > options.l1, shrunk / ((options.beta + np.sqrt(n[i])) / options.alpha + options.l2), 0)

    rows = []
    # Hashing takes many times a text's size, so it goes piece by piece; only bucket numbers and shares stay.
    for piece in text_chunks([pa.RecordBatch.from_arrays([texts], ["text"])]):
        buckets, first = ngram_buckets(piece.column("text"), options.bucket_bits)
        for a, b in zip(first, first[1:]):
            index, count = np.unique(buckets[a:b], return_counts=True)
            # The last coordinate is the intercept.
            rows.append((np.append(index, len(z) - 1).astype(np.int32), np.append(count / max(1, count.sum()) * SCALE, 1.0)))
    order = np.random.default_rng(7)
    for _ in range(options.epochs):
        for k in order.permutation(len(labels)):
            i, x = rows[k]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[k]) * x
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / options.alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return weights(np.arange(len(z)))


#: n-gram shares are small numbers; this brings them to the size of the intercept's 1.
SCALE = 30.0


def train(labelled: DataFrame, options: Training = Training()) -> np.ndarray:
    """Learn bucket weights from ``labelled`` (doc_id, text, label 0 or 1; other labels are left out).

    Without any labelled row all weights are zero, so that every text scores 0.5.
    """
    rows = labelled.where(F.col("label").isin(0, 1))
    total = rows.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("training sample")), F.lit(1 << 30))
    share = min(1.0, options.sample_rows / max(1, total))
    sample = rows.where(draw < int(share * (1 << 30))).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(options.shards)).alias("shard"), "doc_id", whole_text().alias("text"), F.col("label").cast("double").alias("label")
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "text"])
        w = train_shard(pa.array(pdf["text"], pa.string()), pdf["label"].to_numpy(), options)
        used = np.flatnonzero(w)
        return pd.DataFrame({"bucket": used, "weight": w[used], "shard": pdf["shard"].iloc[0]})

    fitted = sample.groupBy("shard").applyInPandas(fit, "bucket long, weight double, shard long")
    weights = np.zeros((1 << options.bucket_bits) + 1)
    shards = set()
    for bucket, weight, shard in fitted.toPandas().sort_values(["bucket", "shard"]).itertuples(index=False):
        weights[bucket] += weight
        shards.add(shard)
    return weights / max(1, len(shards))


def text_scores(texts: pa.Array, weights: np.ndarray, bucket_bits: int) -> np.ndarray:
    """The probability that each text is of quality 1."""
    buckets, first = ngram_buckets(texts, bucket_bits)
    sums = np.concatenate([[0.0], np.cumsum(weights[buckets])])
    total = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first)) * SCALE + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` of every row; a missing text scores as an empty one."""
    bits = int(len(weights) - 1).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            scores = text_scores(batch.column("text"), shared.value, bits)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all columns as they are."""
    bits = int(len(weights) - 1).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield batch.filter(pa.array(text_scores(batch.column("text"), shared.value, bits) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document's label is kept from training: a third of all, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_weights(docs: DataFrame, root: str, options: Training = Training()) -> np.ndarray:
    """Weights learned from those ``docs`` that have a quality label below ``root`` and aren't held out."""
    labels = read_table(docs.sparkSession, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return train(labels.where(~held_out()).join(docs.select("doc_id", "text"), "doc_id"), options)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``; 1 stands for good quality.

    Every row gives a row, repeated ones too.  Empty and missing texts get the intercept's score.
    """
    docs = documents(spark, root)
    scored = score(docs, quality_weights(docs, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

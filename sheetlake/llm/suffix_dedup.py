"""Remove long byte strings that occur more than once: suffixes that begin alike, told apart from coarse to fine.

The suffix at a byte is repeated if another one has the same first ``threshold`` bytes, its stretch.
Sending every byte's suffix through a shuffle would take many times the corpus, so neighbouring stretches
are sent together.  Each has a key, the smallest hash among its shorter strings.  Equal stretches have
equal keys, and a run of neighbouring stretches shares one.

1. A sketch tells which keys occur once only; no repeated stretch has one of those.
2. The other runs are compared whole.  All stretches of a run that occurs twice are repeated, which
   settles the inside of every long passage.
3. A run that occurs once but shares its key with others can still have some of their stretches, as at
   the edges of passages.  These runs are cut into shorter ones, by the keys of longer strings, and
   compared again.  In the last round every stretch stands for itself, so nothing stays open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.repeat_sketch import sketch_present, sketch_repeats
from sheetlake.llm.text import byte_sums, documents, mix, numbered_rows, sliding_min, span_hashes, stage, string_hashes, text_bytes, text_chunks, whole_text

THRESHOLD = 200
#: Share of the threshold that a key's string takes, round by round; longer strings make shorter runs.
SHARES = (0.6, 0.9, 1.0)
#: Bytes of text whose stretches are hashed at once; their hashes stay in the processor's cache.
PIECE_BYTES = 1 << 16


class Stretches:
    """All stretches of ``threshold`` bytes in a batch of texts: their ``starts``, keys and hashes."""

    def __init__(self, texts: pa.Array, threshold: int):
        data, self.offsets = text_bytes(texts)
        self.threshold, n = threshold, len(data)
        self.sums = byte_sums(data)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        starts = np.arange(max(0, n - threshold + 1))
        self.starts = starts[self.text[starts] == self.text[starts + threshold - 1]] if len(starts) else starts

    def _strings(self, share: float) -> tuple[np.ndarray, int]:
        """Hashes of all strings of this share, and how many of them a stretch has."""
        size = max(1, int(self.threshold * share))
        return string_hashes(self.sums, size), self.threshold - size + 1

    def keys(self, share: float) -> np.ndarray:
        """The key of each stretch, not yet mixed."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        return sliding_min(*self._strings(share))[self.starts]

    def key_places(self, share: float) -> np.ndarray:
        """The keys once for each place of their strings, so that a text repeating itself has them twice."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        strings, width = self._strings(share)
        held = np.full(len(strings) + width - 1, ~np.uint64(0))
        held[self.starts + width - 1] = ~sliding_min(strings, width)[self.starts]
        return mix(strings[~sliding_min(held, width) == strings])

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        return span_hashes(self.sums, starts, starts + self.threshold)

    def run_starts(self, starts: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        """Where in ``starts`` a new run of neighbours in one text with the same ``keys`` begins."""
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(starts) > 1) | (np.diff(self.text[starts]) > 0)
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
        return np.flatnonzero(new)


def _place_hashes(doc_ids: pa.Array, starts: np.ndarray) -> np.ndarray:
    return mix(mix(doc_ids.to_numpy(zero_copy_only=False).view(np.uint64)) + starts.astype(np.uint64))


def _hashed_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_place_hashes(batch.column("doc_id"), batch.column("start").to_numpy()).view(np.int64))], ["hash"])


def _runs(texts: DataFrame, sketch, level: int, threshold: int) -> DataFrame:
    """``doc_id, start, end, key, whole``: the runs of round ``level`` in what ``sketch`` leaves open.

    The sketch has keys in the first round, later the places of the round before's runs.  ``whole`` is the
    hash of a run's text.  Spans that are known to be repeated, because their stretches occur twice near by,
    have no key and are like no other run; only the first round looks for those.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, max_bytes=PIECE_BYTES):
            all_ = Stretches(batch.column("text"), threshold)
            keys = [all_.keys(share) for share in SHARES[: max(1, level)]]
            first = all_.run_starts(all_.starts, *keys)
            start = all_.starts[first]
            text = all_.text[start]
            asked = _place_hashes(batch.column("doc_id").take(pa.array(text)), start - all_.offsets[text]) if level else mix(keys[0][first])
            open_ = np.repeat(sketch.value.maybe(asked), np.diff(np.append(first, len(all_.starts))))
            starts = all_.starts[open_]
            if not len(starts):
                continue
            if SHARES[level] == 1:
                # Equal stretches near by are known to be repeated, so one of them is enough.
                whole, first = np.unique(all_.hashes(starts), return_index=True)
                start, end, key = starts[first], starts[first] + threshold, whole
            else:
                keys = [x[open_] for x in (keys if level == 0 else [*keys, all_.keys(SHARES[level])])]
                first = all_.run_starts(starts, *keys)
                start, end = starts[first], starts[np.append(first[1:], len(starts)) - 1] + threshold
                key, whole = reduce(lambda a, b: mix(a + b[first]), keys, np.zeros(len(first), np.uint64)), span_hashes(all_.sums, start, end)
            known = np.zeros(0, np.int64)
            if level == 0:
                hashes = all_.hashes(starts)
                ordered = np.sort(hashes)
                twice = ordered[1:][ordered[1:] == ordered[:-1]]
                if len(twice):
                    known = starts[twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes]
            first = all_.run_starts(known)
            start = np.concatenate([known[first], start])
            end = np.concatenate([known[np.append(first[1:], len(known))[: len(first)] - 1] + threshold, end])
            text = all_.text[start]
            start, end, ids = start - all_.offsets[text], end - all_.offsets[text], batch.column("doc_id").take(pa.array(text))
            n = len(first)
            whole = np.concatenate([_place_hashes(ids[:n], start[:n]), whole])
            key = pa.array(np.concatenate([whole[:n], key]).view(np.int64), mask=np.arange(len(start)) < n)
            yield pa.RecordBatch.from_arrays([ids, pa.array(start, pa.int32()), pa.array(end, pa.int32()), key, pa.array(whole.view(np.int64))], ["doc_id", "start", "end", "key", "whole"])

    return texts.mapInArrow(run, "doc_id long, start int, end int, key long, whole long")


def _covered(n: int, row_starts: pa.Scalar, row_ends: pa.Scalar) -> np.ndarray:
    """Which of ``n`` bytes lie in one of the spans."""
    if not row_starts.is_valid:
        return np.zeros(n, bool)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.minimum(row_starts.values.to_numpy(), n), 1)
    np.add.at(change, np.minimum(row_ends.values.to_numpy(), n), -1)
    return np.cumsum(change[:-1]) > 0


def repeated_spans(texts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id, starts, ends``: spans of ``texts`` (doc_id, text) that together cover every byte of
    every string of ``threshold`` bytes that also starts anywhere else."""
    context = texts.sparkSession.sparkContext
    sketch = sketch_repeats(texts, lambda column: Stretches(column, threshold).key_places(SHARES[0]), PIECE_BYTES)
    found = []
    for level in range(len(SHARES)):
        alike, place = Window.partitionBy("whole"), F.struct("doc_id", "start")
        runs = _runs(texts, context.broadcast(sketch), level, threshold).select(
            "doc_id", "start", "end", "key", F.count(F.lit(1)).over(alike).alias("n"), (F.first(place).over(alike) == place).alias("is_first")
        )
        if level + 1 < len(SHARES):
            runs = stage(runs, "repeats")
            # A run that occurs once can still share stretches with other runs of its key; of equal runs one is enough.
            open_ = runs.where("key is not null").groupBy(F.col("key").alias("open_key")).agg(F.count(F.lit(1)).alias("n_runs"), F.min("n").alias("fewest")).where("n_runs > 1 and fewest = 1")
            places = runs.where("is_first").join(open_, F.col("key") == F.col("open_key"), "left_semi").select("doc_id", "start")
            sketch = sketch_present(places.mapInArrow(_hashed_places, "hash long"), sketch.bits)
        found.append(runs.where("n > 1 or key is null"))
    spans = reduce(DataFrame.union, [df.select("doc_id", "start", "end") for df in found])
    return spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def remove_repeated_strings(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's UTF-8 bytes without repeated strings.

    ``n_spans`` counts the removed runs, ``kept`` has the other bytes.  Strings are judged on the texts
    as they come and never reach over a text's end.  A missing text is an empty one.  Rows that share a
    doc_id or have none are documents of their own.
    """
    texts = numbered_rows(docs).select(F.col("id").alias("doc_id"), F.col("row.doc_id").cast("long").alias("given_id"), whole_text("row.text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for a, b, starts, ends in zip(offsets, offsets[1:], batch.column("starts"), batch.column("ends")):
                gone = _covered(b - a, starts, ends)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((b - a, int(gone.sum()), spans, data[a:b][~gone].tobytes()))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("given_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(repeated_spans(texts.drop("given_id"), threshold), "doc_id", "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove strings of 200 bytes or more that occur more than once from all documents."""
    cleaned = remove_repeated_strings(documents(spark, root))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Remove passages that an earlier document already has, by a count-min prefilter.

A window is a fixed number of neighbouring words.  The first pass sketches how often windows occur.
It counts, for each window, the smallest hash of the short word groups inside it: equal windows have
equal ones, so a window is never underestimated, and neighbouring windows mostly share theirs, so
there are some twenty times fewer keys than windows.  The second pass groups only the windows that
the sketch calls repeated, by their full hash, and finds the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.repeat_sketch import sketch_repeats
from sheetlake.llm.text import byte_sums, documents, mix, numbered_rows, running_sum, sliding_min, span_hashes, string_hashes, text_bytes, text_chunks, whole_text, word_spans

WINDOW_WORDS = 50
GROUP_WORDS = 8


def window_hashes(texts: pa.Array, window: int = WINDOW_WORDS, group: int = GROUP_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window within one text: the text's number, its first word's, its hash and its key."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    if len(starts) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = running_sum(span_hashes(byte_sums(data), starts, ends))
    at = np.arange(len(starts) - window + 1)
    text = np.searchsorted(first, at, side="right") - 1
    inside = at + window <= first[text + 1]
    keys = sliding_min(string_hashes(sums, group), window - group + 1)
    at, text = at[inside], text[inside]
    return text, at - first[text], span_hashes(sums, at, at + window), keys[at]


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, starts)``: first words of a document's windows that a smaller doc_id has as well."""
    group = min(GROUP_WORDS, window)

    def keys_of(column: pa.Array) -> np.ndarray:
        text, _, _, keys = window_hashes(column, window, group)
        # Once for each text, or a little more often.
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        return mix(keys[new])

    sketch = texts.sparkSession.sparkContext.broadcast(sketch_repeats(texts, keys_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            text, start, hashes, keys = window_hashes(batch.column("text"), window, group)
            found = np.flatnonzero(sketch.value.maybe_runs(keys))
            ids = batch.column("doc_id").take(pa.array(text[found]))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[found].view(np.int64)), ids, pa.array(start[found].astype(np.int32))], ["hash", "doc_id", "start"])

    windows = texts.select("doc_id", "text").mapInArrow(run, "hash long, doc_id long, start int")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    later = windows.join(first.select("hash", "first_id"), "hash").where("doc_id > first_id")
    return later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words that a repeated window covers.

    ``kept`` has the other words, joined by one space.  Windows are judged on the texts as they come.
    A missing text has no words; a text shorter than a window loses none.  Rows that share a doc_id
    or have none are documents of their own, which come after all others (but for one row of each doc_id).
    """
    texts = numbered_rows(docs).select(F.col("id").alias("doc_id"), F.col("row.doc_id").cast("long").alias("given_id"), whole_text("row.text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = text.encode("utf-8", "replace").split()
                n_words.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    at = np.unique(starts.values.to_numpy())
                    at = at[at + window <= len(words)]
                    change[at] += 1
                    change[at + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("given_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(repeated_windows(texts, window), "doc_id", "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has from all documents."""
    cleaned = remove_repeated_passages(documents(spark, root))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

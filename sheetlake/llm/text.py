"""What the corpus operators share: the documents table, staged tables, and byte-level hashing.

Words are runs of characters other than the six ASCII white-space characters.  The hashing
helpers work on whole Arrow batches at a time: a batch's texts lie in one byte buffer, and the
hash of any stretch of it follows from one running sum, so no Python loop touches single words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.session import scratch_dir, ship_package
from sheetlake.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bytes of text that the Python side of an operator works on at once; one text may be longer.
CHUNK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below ``root``, with the package available to its Python workers."""
    ship_package(spark)
    return read_table(spark, root, "documents")


def whole_text(column: str = "text") -> Column:
    """The text column, a missing text being an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the session's shared scratch folder and return the written table."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``(id, row)``: all columns of ``docs`` as ``row``, and a number that no other row has.

    The number is the doc_id.  Of several rows that share one, the first by text hash has it; the
    others, and rows without a doc_id, get numbers above all doc_ids.  Only these odd rows are written
    out, so that their numbers stay the same however often the result is read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    counts = rows.groupBy("id").count()
    odd = F.col("id").isNull() | (F.col("count") > 1)
    facts = counts.agg(F.max("id").alias("top"), F.count_if(odd).alias("n_odd")).first()
    if not facts["n_odd"]:
        return rows
    shared = stage(counts.where("id is not null and count > 1").select(F.col("id").alias("shared_id")), "shared-ids")
    same, given = F.col("id") == F.col("shared_id"), rows.where("id is not null")
    apart = given.join(shared, same, "left_semi").union(rows.where("id is null")).orderBy("id", F.xxhash64(whole_text("row.text")))
    apart = stage(apart.withColumn("n", F.monotonically_increasing_id()), "odd-rows")
    first = apart.where("id is not null").groupBy("id").agg(F.min("n").alias("first_n")).select("first_n")
    number = F.when(F.col("first_n").isNull(), F.col("n") + (max(facts["top"] or 0, 0) + 1)).otherwise(F.col("id"))
    apart = apart.join(first, F.col("n") == F.col("first_n"), "left").select(number.alias("id"), "row")
    return given.join(shared, same, "left_anti").union(apart)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            reach = (ends[start - 1] if start else 0) + max_bytes
            stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and the offset of each text in it (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``."""
    return _powers(base, 1 << max(10, int(n - 1).bit_length()))[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly, one to one (the finaliser of the splitmix64 generator)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def running_sum(values: np.ndarray) -> np.ndarray:
    """Sums of ``values[i] * multiplier ** i``, from which ``span_hashes`` reads any stretch."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_MULTIPLIER, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch [start, end); equal stretches have equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def string_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """An unmixed hash of every stretch of ``size`` values; put it through ``mix`` for ``span_hashes``."""
    n = len(sums) - size
    return (sums[size:] - sums[:n]) * powers(_INVERSE, len(sums))[:n]


def byte_sums(data: np.ndarray) -> np.ndarray:
    """``running_sum`` over bytes."""
    return running_sum(_byte_codes()[data])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in a buffer of texts, and the number of the first word of each
    text (with the number of words at the end)."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    # A word also ends where its text ends.
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_text))
    return starts, ends, np.searchsorted(starts, offsets)


def word_count(text: Column) -> Column:
    """Number of words, as a long; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[: len(out) - (width - reach)], out[width - reach :]) if reach < width else out

"""A count-min sketch that tells which keys of a corpus may occur more than once.

Every task counts the cells that its own keys fall into; the counts are added up by cell, and a key
whose cells all count two or more may be repeated.  The sketch can overestimate and never
underestimates, so a key that it calls single is single.  Only one bit per cell leaves the merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.llm.text import CHUNK_BYTES, mix, text_chunks

ROWS = 2
#: Cells per byte of text and their bounds.  At the upper bound a row's bits take 64 MB; beyond about
#: 50 GB of text more and more single keys pass as repeated, which costs time, not correctness.
CELLS_PER_BYTE, MIN_BITS, MAX_BITS = 1 / 8, 16, 29
_SLICE_BITS = 16


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((keys >> np.uint64(row * (64 - MAX_BITS))) & np.uint64((1 << bits) - 1)).astype(np.int64)


class KeySketch:
    """The merged sketch: ``maybe`` is false only for keys that the sketched rows don't hold often enough."""

    def __init__(self, bits: int, seen: np.ndarray):
        self.bits, self.seen = bits, seen

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for row in range(ROWS):
            cells = _cells(keys, row, self.bits)
            out &= (self.seen[row, cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
        return out

    def maybe_runs(self, keys: np.ndarray) -> np.ndarray:
        """``maybe`` for keys that mostly equal the one before."""
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        return np.repeat(self.maybe(mix(keys[first])), np.diff(np.append(first, len(keys))))


def merge_cells(cells: DataFrame, bits: int, at_least: int) -> KeySketch:
    """Add up ``cells`` (cell, n) and keep one bit for each cell that counts ``at_least``."""

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << _SLICE_BITS, bool)
        flags[pdf["cell"].to_numpy() & ((1 << _SLICE_BITS) - 1)] = True
        return pd.DataFrame({"slice": [pdf["slice"].iloc[0]], "flags": [np.packbits(flags, bitorder="little").tobytes()]})

    merged = cells.groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)
    slices = merged.select(F.shiftright("cell", _SLICE_BITS).alias("slice"), "cell").groupBy("slice").applyInPandas(pack, "slice long, flags binary")
    seen = np.zeros((ROWS << bits) >> 3, np.uint8)
    width = 1 << _SLICE_BITS >> 3
    for number, flags in slices.collect():
        seen[number * width : (number + 1) * width] = np.frombuffer(flags, np.uint8)
    return KeySketch(bits, seen.reshape(ROWS, -1))


def sketch_present(keys: DataFrame, bits: int) -> KeySketch:
    """Sketch which values the column ``hash`` has at all."""
    parts = [F.shiftrightunsigned("hash", row * (64 - MAX_BITS)).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(row << bits) for row in range(ROWS)]
    return merge_cells(keys.select(F.explode(F.array(*parts)).alias("cell"), F.lit(1).alias("n")), bits, 1)


def sketch_repeats(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], batch_bytes: int = CHUNK_BYTES) -> KeySketch:
    """Sketch the 64-bit keys that ``keys_of`` takes from each batch of ``texts`` (text), of about ``batch_bytes``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, int(size * CELLS_PER_BYTE).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in text_chunks(batches, max_bytes=batch_bytes):
            waiting.append(keys_of(batch.column("text")))
            if sum(map(len, waiting)) > 1 << 20:
                yield from partial(np.concatenate(waiting))
                waiting = []
        if waiting:
            yield from partial(np.concatenate(waiting))

    def partial(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in range(ROWS):
            cells, counts = np.unique(_cells(keys, row, bits), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cells + (row << bits), "n": np.minimum(counts, 2)})

    return merge_cells(texts.select("text").mapInArrow(count, "cell long, n long"), bits, 2)

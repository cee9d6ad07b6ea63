"""Mine hard negatives: rows of another label that come close to an anchor, but not too close.

An anchor's positives are its best rows of the same label.  Each positive opens a window of scores, a
share of its own, that is filled with the best rows of other labels.  Both are threshold joins: they
find all rows that reach a score, and the threshold falls until every window is full.

The join follows L2AP.  The index runs over groups of dimensions, heaviest first, and leaves out a
row's last groups as soon as the norm that remains there can't bring any anchor to its threshold.  Scores
are added up group by group; a pair is given up when the remaining norms can't lift it to the threshold.

Anchors go to the tasks in blocks of bounded size, and the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.llm.text import stage
from sheetlake.session import scratch_dir, ship_package

GROUP_DIMS = 16
BLOCK_ANCHORS = 4096
#: Scores that a task adds up at once.
PIECE_PAIRS = 1 << 21
#: A row goes on by single pairs once so small a share of the anchors can still reach their threshold.
FEW = 1 / 32
#: Covers the rounding of norms, so that no pair at its threshold is lost.
SLACK = 1 + 1e-9
SCALE = 256


@dataclass(frozen=True)
class Windows:
    """Windows of scores to fill for a block of anchors.

    ``no`` numbers the windows, ``anchor`` is a window's row in ``vectors``; both rise.  A window takes the
    ``need`` best rows with a score in [low, high), of the anchor's own label if ``same_label``, else of
    others.  ``positive_id`` and ``positive_score`` say where it comes from.  ``dims`` has the dimensions in
    the order in which ``vectors`` holds them.
    """

    vectors: np.ndarray
    dims: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    same_label: bool
    no: np.ndarray
    anchor: np.ndarray
    positive_id: np.ndarray
    positive_score: np.ndarray
    low: np.ndarray
    high: np.ndarray
    need: np.ndarray

    def pick(self, keep: np.ndarray, **changes: np.ndarray) -> Windows:
        per_window = ("no", "anchor", "positive_id", "positive_score", "low", "high", "need")
        return replace(self, **{name: changes.get(name, getattr(self, name))[keep] for name in per_window})


def remaining_norms(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The norm of each vector from each of ``edges`` on."""
    squares = np.zeros((len(vectors), vectors.shape[1] + 1))
    squares[:, :-1] = np.cumsum((vectors * vectors)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(squares[:, edges]) * SLACK


def threshold_pairs(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and inner product of all pairs that reach the anchor's ``least``."""
    edges = np.append(np.arange(0, rows.shape[1], GROUP_DIMS), rows.shape[1])
    row_norms, anchor_norms = remaining_norms(rows, edges), remaining_norms(anchors, edges)
    # What a row's remaining norm is multiplied by at most, in shares of the threshold; thresholds up to 0 are always in reach.
    reach = np.max(np.where(least[:, None] > 0, anchor_norms / np.where(least > 0, least, 1)[:, None], np.inf), axis=0)

    def indexed(at: np.ndarray, group: int) -> np.ndarray:
        return np.isinf(reach[group]) | (row_norms[at, group] * min(reach[group], 1e300) >= 1)

    at = np.flatnonzero(indexed(np.arange(len(rows)), 0))
    partial = np.zeros((len(at), len(anchors)))
    single, whole = [], []
    for group, (a, b) in enumerate(zip(edges, edges[1:]), 1):
        partial += rows[at, a:b] @ anchors[:, a:b].T
        possible = partial + row_norms[at, group, None] * anchor_norms[:, group] >= least
        if b == rows.shape[1]:
            i, j = np.nonzero(possible)
            whole.append((at[i], j, partial[i, j]))
            break
        leaves = (possible.sum(axis=1) <= len(anchors) * FEW) | ~indexed(at, group)
        i, j = np.nonzero(possible[leaves])
        single.append((at[leaves][i], j))
        at, partial = at[~leaves], partial[~leaves]
    for i, j in single:
        for k in range(0, len(i), 1 << 16):
            one, other = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            whole.append((one, other, np.einsum("ij,ij->i", rows[one], anchors[other])))
    row, anchor, score = (np.concatenate(x) for x in zip(*whole))
    reached = score >= least[anchor]
    return row[reached], anchor[reached], score[reached]


class Filling:
    """The best rows so far of each window; full windows raise their own threshold."""

    def __init__(self, windows: Windows):
        self.windows, self.low = windows, windows.low.astype(float)
        self.first = np.searchsorted(windows.anchor, np.arange(len(windows.ids) + 1))
        self.window, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def least(self) -> np.ndarray:
        """The score below which an anchor needs no more rows."""
        out = np.full(len(self.windows.ids), np.inf)
        np.minimum.at(out, self.windows.anchor, self.low)
        return out

    def add(self, row_ids: np.ndarray, row_labels: np.ndarray, vectors: np.ndarray) -> None:
        w = self.windows
        least = self.least()
        open_ = np.flatnonzero(least < np.inf)
        row, anchor, score = threshold_pairs(vectors, w.vectors[open_], least[open_])
        anchor = open_[anchor]
        fits = ((row_labels[row] == w.labels[anchor]) == w.same_label) & (row_ids[row] != w.ids[anchor])
        row, anchor, score = row[fits], anchor[fits], score[fits]
        # Each pair is offered to all windows of its anchor.
        n = self.first[anchor + 1] - self.first[anchor]
        pair = np.repeat(np.arange(len(row)), n)
        window = self.first[anchor][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        inside = (score[pair] >= self.low[window]) & (score[pair] < w.high[window])
        pair, window = pair[inside], window[inside]
        window, ids, scores = np.append(self.window, window), np.append(self.id, row_ids[row[pair]]), np.append(self.score, score[pair])
        order = np.lexsort((ids, -scores, window))
        window, ids, scores = window[order], ids[order], scores[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        best = place < w.need[window]
        self.window, self.id, self.score = window[best], ids[best], scores[best]
        last = place[best] == w.need[self.window] - 1
        self.low[self.window[last]] = self.score[last]


def matrix(lists: pa.Array, dims: int) -> np.ndarray:
    """Lists of numbers as rows of ``dims``; missing numbers at the end are 0."""
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lists)), n)
    column = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    out, inside = np.zeros((len(lists), dims)), column < dims
    out[row[inside], column[inside]] = lists.flatten().to_numpy(zero_copy_only=False)[inside]
    return out


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector``: components as whole numbers, without rows that miss a label or any finite component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            n = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            values = np.floor(pc.fill_null(lists.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False) * scale)
            bad = np.bincount(np.repeat(np.arange(len(lists)), n), ~np.isfinite(values), len(lists)) > 0
            whole = pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), whole], ["vec_id", "label", "vector"]).filter(pa.array(~bad))

    given = vectors.where("vec_id is not null and label is not null and embedding is not null")
    return given.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(run, "vec_id long, label long, vector array<double>")


HITS = "anchor_id long, positive_id long, positive_score long, window long, row_id long, score long"


def search(rows: DataFrame, windows: Windows) -> DataFrame:
    """The best rows for each window (``HITS``), from every task that has some."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        filling, size = Filling(w), max(1, PIECE_PAIRS // max(1, len(w.ids)))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                piece = batch.slice(start, size)
                ids, labels = (piece.column(c).to_numpy() for c in ("vec_id", "label"))
                filling.add(ids, labels, matrix(piece.column("vector"), len(w.dims))[:, w.dims])
        at, anchor = filling.window, w.anchor[filling.window]
        columns = [w.ids[anchor], w.positive_id[at], w.positive_score[at], w.no[at], filling.id, filling.score.astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in HITS.split(", ")])

    return rows.mapInArrow(run, HITS)


def best(hits: DataFrame, most: int) -> DataFrame:
    """The ``most`` best hits of each window with their ``rank``; of equal scores, the smaller id comes first."""
    best_first = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def fill(rows: DataFrame, windows: Windows, thresholds: list[np.ndarray]) -> list[str]:
    """Write the best rows for each window to folders, with thresholds that fall until all are full.

    Each step looks only below the last one's thresholds, and only for windows that still need rows.
    """
    folders = []
    for least in thresholds:
        if not len(windows.no):
            break
        low = np.maximum(least[windows.no], windows.low)
        folders.append(scratch_dir(rows.sparkSession, "hits"))
        search(rows, windows.pick(low < windows.high, low=low)).write.parquet(folders[-1])
        # No more than the windows of one block come back.
        found = read_hits(rows, folders[-1:]).groupBy("window").count().toPandas()
        need = windows.need.copy()
        need[np.searchsorted(windows.no, found["window"])] -= found["count"].to_numpy()
        windows = windows.pick((need > 0) & (low > windows.low), need=need, high=np.minimum(low, windows.high))
    return folders


def read_hits(rows: DataFrame, folders: list[str]) -> DataFrame:
    spark = rows.sparkSession
    return spark.read.schema(HITS).parquet(*folders) if folders else spark.createDataFrame([], HITS)


def anchor_blocks(anchors: DataFrame, need: int) -> Iterator[Windows]:
    """The anchors in blocks of about ``BLOCK_ANCHORS``, each with one window over all scores of its own label."""
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(max(1, blocks))))
    for block in range(blocks):
        table = dealt.where(F.col("block") == block).toArrow()
        if not table.num_rows:
            continue
        lists = table.column("vector").combine_chunks()
        vectors = matrix(lists, max(1, pc.max(pc.list_value_length(lists)).as_py()))
        dims = np.argsort(-(vectors * vectors).sum(axis=0), kind="stable")
        ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        n, no = len(ids), np.arange(len(ids))
        yield Windows(vectors[:, dims], dims, ids, labels, True, no, no, ids, no, np.full(n, -np.inf), np.full(n, np.inf), np.full(n, need))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vectors`` (vec_id, embedding, label).

    ``anchors`` says which rows are anchors.  Each has its ``positives`` best other rows of the same label, and
    for each of these the ``negatives`` best rows of other labels that score from ``low_percent`` to
    ``high_percent`` of the positive's score; fewer, if there are no more.  Scores are inner products of
    components times 256, rounded down; they are exact up to 2^53.  Of equal scores the smaller vec_id comes
    first.  Rows that miss their id, label or any finite component take no part.  A shorter vector counts
    as having zeros at its end.  Rows that share a vec_id take part one by one, but never for each other.
    """
    ship_package(vectors.sparkSession)
    rows, folders = stage(quantised(vectors), "vectors"), []
    for block in anchor_blocks(rows.where(anchors), positives):
        itself = (block.vectors * block.vectors).sum(axis=1)
        near = best(read_hits(rows, fill(rows, block, [itself / 2, itself / 4, block.low])), positives).toPandas().sort_values(["window", "rank"])
        anchor, score = near["window"].to_numpy(), near["score"].to_numpy()
        low, high = -(-low_percent * score // 100), high_percent * score // 100 + 1
        windows = replace(block, same_label=False, no=np.arange(len(near)), anchor=anchor, positive_id=near["row_id"].to_numpy(), positive_score=score, low=low, high=high, need=np.full(len(near), negatives))
        folders += fill(rows, windows, [low + (high - low) * part for part in (0.5, 0.25, 0)])
    found = best(read_hits(rows, folders), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Pack documents into training sequences of several permitted lengths by variable-capacity best fit.

Pieces are placed from long to short into the open sequence with the least room that still holds
them.  If none does, a new one opens, of the length that costs least for each token that it is going to
hold.  That is estimated from the sizes still to be placed: a length is filled with the longest pieces
that fit, and pieces counted on for one sequence are not counted on for another.  At the end each
sequence is cut down to the shortest permitted length that holds its contents.

Sizes are counted in tokens, and the sequences hold the tokens themselves with the documents' borders.
Documents are dealt to shards of bounded size by a hash, and each shard is packed in one task; more
documents mean more shards, not larger ones.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.text import documents, stage, text_chunks, whole_text
from sheetlake.llm.token_files import END_TOKEN, default_tokenizer, word_encoder

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Pieces and tokens that a shard has on average at most.
SHARD_PIECES, SHARD_TOKENS = 20_000, 1 << 23


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: linear work and attention, equal at 32,768 tokens."""
    return length + length * length / 32_768


def _filling(room: int, free: list[int], sizes: int) -> list[tuple[int, int]]:
    """Pieces for ``room``, as (size, number), the longest that fit first.

    ``free`` has the number of pieces of each size, and bit n of ``sizes`` is set if there are any of size n.
    """
    taken, limit = [], room
    while fitting := sizes & ((2 << limit) - 1):
        size = fitting.bit_length() - 1
        n = min(free[size], room // size)
        taken.append((size, n))
        room -= n * size
        limit = min(room, size - 1)
    return taken


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and offset of each piece, and each sequence's final length.

    ``sizes`` descend and none exceeds the largest permitted length.
    """
    lengths = tuple(sorted(lengths))
    open_by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r is set if an open sequence has room r
    number, offset, used = [], [], []
    # Pieces to come that no open sequence counts on, by size; bit n of free_sizes is set if there are any of size n.
    to_come, free, free_sizes = [0] * (lengths[-1] + 1), [0] * (lengths[-1] + 1), 0
    for size in sizes:
        to_come[size] += 1
        free[size] += 1
        free_sizes |= 1 << size

    def keep_free(size: int, n: int) -> None:
        nonlocal free_sizes
        if free[size] and not n:
            free_sizes ^= 1 << size
        free[size] = n

    for size in sizes:
        to_come[size] -= 1
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
            keep_free(size, min(free[size], to_come[size]))
        else:
            keep_free(size, max(0, free[size] - 1))
            best = None
            for length in lengths[bisect_left(lengths, size) :]:
                filling = _filling(length - size, free, free_sizes)
                held = size + sum(s * n for s, n in filling)
                cost = sequence_cost(lengths[bisect_left(lengths, held)]) / held
                if best is None or cost < best[0]:
                    best = cost, length, filling
            _, room, filling = best
            for s, n in filling:
                keep_free(s, free[s] - n)
            k = len(used)
            used.append(0)
        number.append(k)
        offset.append(used[k])
        used[k] += size
        room -= size
        if room:
            open_by_room[room].append(k)
            rooms |= 1 << room
    return number, offset, [next(x for x in lengths if x >= n) for n in used]


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int, end_token: int) -> DataFrame:
    """``doc_id, first_token, n_tokens, ids``: each text's tokens and an end token, cut after every ``most``.

    ``ids`` has the tokens as little-endian integers of the smallest type that fits the vocabulary.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in text_chunks(batches):
            rows, firsts, pieces = [], [], []
            for row, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids = np.append(ids, encoder.type.type(end_token))
                for first in range(0, len(ids), most):
                    rows.append(row)
                    firsts.append(first)
                    pieces.append(ids[first : first + most])
            columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(firsts, pa.int64()), pa.array(map(len, pieces), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_token", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(run, "doc_id long, first_token long, n_tokens int, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, lengths: tuple[int, ...] = LENGTHS, end_token: int = END_TOKEN, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Pack the tokens of ``docs``, one row per sequence: ``shard, sequence, length, ids, doc_ids, first_tokens, offsets``.

    A sequence is named by (shard, sequence) and has at most ``length`` tokens, one of the permitted
    lengths; ``ids`` has no padding.  ``doc_ids`` lists the documents in it, ``offsets`` where each starts
    in ``ids``, and ``first_tokens`` at which of its own tokens.  Every document ends with an end token; one
    longer than the largest length is cut into pieces of that length and a rest.  Every row is packed,
    repeated ones too, and a missing or empty text is its end token.
    """
    pieces = stage(token_pieces(docs, tokenizer_file or default_tokenizer(), max(lengths), end_token), "pieces")
    size = pieces.agg(F.count("*").alias("pieces"), F.sum("n_tokens").alias("tokens")).first()
    shards = max(1, -(-size["pieces"] // shard_pieces), -(-(size["tokens"] or 0) // SHARD_TOKENS))

    def run(shard: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("first_token", "ascending")])
        number, offset, length = (np.array(x, np.int32) for x in best_fit(table["n_tokens"].to_pylist(), lengths))
        order = np.lexsort((offset, number))
        table = table.take(pa.array(order))
        # Where each sequence starts, counted in pieces and in tokens.
        first = np.searchsorted(number[order], np.arange(len(length) + 1))
        before = np.concatenate([[0], np.cumsum(table["n_tokens"].to_numpy())])
        data = b"".join(table["ids"].to_pylist())
        ids = np.frombuffer(data, f"<u{len(data) // before[-1]}").astype(np.int32)

        def lists(starts: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)

        columns = [pa.array([shard[0].as_py()] * len(length), pa.int64()), pa.array(np.arange(len(length)), pa.int32()), pa.array(length), lists(before[first], pa.array(ids))]
        columns += [lists(first, x) for x in (table["doc_id"].combine_chunks(), table["first_token"].combine_chunks(), pa.array(offset[order]))]
        return pa.Table.from_arrays(columns, ["shard", "sequence", "length", "ids", "doc_ids", "first_tokens", "offsets"])

    # Documents that repeat one id are told apart by their row's place, so no id fills a shard.
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "first_token", F.monotonically_increasing_id()), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(
        run, "shard long, sequence int, length int, ids array<int>, doc_ids array<long>, first_tokens array<long>, offsets array<int>"
    )


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences: ``pack_documents`` of the documents table."""
    return pack_documents(documents(spark, root))

"""Drop lines that many documents have, such as menus, licences and footers.

Every long enough line is hashed in normalised form, and the documents that hold each hash are
counted.  A line that too many have is dropped everywhere but in one document; each document is then
put together again from its other lines, in their order.  Only hashes are shuffled to be counted, and
the texts once, to meet the places of their dropped lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.text import WHITE_SPACE, documents, numbered_rows, stage, text_chunks, whole_text

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z, but no other letter, in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # Spark's lower() is much faster, and does the same as long as all characters are ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def hashed_lines(texts: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``id, place, hash, more`` of every line in ``texts`` (id, text) whose key has ``min_chars``.

    ``hash`` and ``more`` are 128 bits together, so that different lines don't meet.
    """
    lines = texts.select("id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    # A key is never longer than its line.
    keys = lines.where(F.length("line") >= min_chars).select("id", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return keys.select("id", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("more"), "key").alias("more"))


def dropped_lines(texts: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``id, places``: the lines that a document loses."""
    lines = stage(hashed_lines(texts, min_chars), "line-hashes")
    counts = lines.groupBy("hash", "more").agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("last_id"))
    # Written out, the frequent lines are a plain join side, so that Spark can split a very frequent line's rows.
    frequent = stage(counts.where(F.col("n_docs") >= min_documents).select("hash", "more", "last_id"), "frequent-lines")
    lost = lines.join(frequent, ["hash", "more"]).where("id <> last_id")
    return lost.groupBy("id").agg(F.collect_list("place").alias("places"))


def drop_frequent_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept``: each text without the lines that ``min_documents`` documents have.

    The largest doc_id that has such a line keeps it, each time it stands there.  Lines end at a line feed
    and are compared by ``line_key``; shorter keys than ``min_chars`` characters never count.  A missing or
    empty text is one empty line.  Rows that share a doc_id or have none are documents of their own, which
    come after all others (but for one row of each doc_id).
    """
    texts = numbered_rows(docs).select("id", F.col("row.doc_id").cast("long").alias("doc_id"), whole_text("row.text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                lines, lost = text.split("\n"), set(places or ())
                rows.append((len(lines), len(lost), "\n".join(line for place, line in enumerate(lines) if place not in lost) if lost else text))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_lines", "n_dropped", "kept"])

    lost = dropped_lines(texts.select("id", "text"), min_chars, min_documents)
    return texts.join(lost, "id", "left").select("doc_id", "text", "places").mapInArrow(run, "doc_id long, n_lines long, n_dropped long, kept string")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop the frequent lines of all documents: ``drop_frequent_lines`` of the documents table."""
    cleaned = drop_frequent_lines(documents(spark, root))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
),
keyed AS (
  SELECT *, translate(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
),
frequent AS (
  SELECT key, max(doc_id) AS last_id FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
marked AS (
  SELECT k.*, f.last_id IS NOT NULL AND f.last_id <> k.doc_id AS dropped FROM keyed k LEFT JOIN frequent f USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

"""Audit how the sources of each language differ in their words, by ranking cells of equal counts.

A term is a run of letters; only A-Z are lower-cased.  A language keeps the terms that enough of its
documents have.  Each source of a language, and the language as a whole, gives every kept term a
share of its occurrences, in billionths and smoothed, so that terms it never uses have one as well.

A share depends on a term's count alone, and most terms have one of few counts.  Terms are therefore
grouped into cells of equal counts, the difference of two shares is worked out once for each cell, and
the cells are ranked by how many terms they stand for.  Only the cells that reach the report are
opened again, in UTF-8 order of their terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.text import documents, stage, text_chunks, whole_text

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Lower-cases A-Z, keeps a-z and all bytes of non-ASCII characters, and makes spaces of the rest.
_TERM_BYTES = bytes(b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
#: Bytes of a text that are split into terms at once, and counts that a task holds before it hands them on.
PIECE_BYTES, HELD_COUNTS = 1 << 20, 400_000


def text_terms(text: str) -> Iterator[list[bytes]]:
    """The terms of ``text`` in order, in lists that each cover about ``PIECE_BYTES``."""
    data, start = text.encode("utf-8", "replace").translate(_TERM_BYTES), 0
    while start < len(data):
        stop = data.find(b" ", start + PIECE_BYTES)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, n_docs``: occurrences and documents so far, several rows for a term."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in groups.items():
            terms = pa.array(uses.keys(), pa.binary()).cast(pa.string())
            names = [pa.array([name] * len(uses), pa.string()) for name in (lang, source)]
            yield pa.RecordBatch.from_arrays([*names, terms, pa.array(uses.values(), pa.int64()), pa.array([docs[t] for t in uses], pa.int64())], ["lang", "source", "term", "n", "n_docs"])
        groups.clear()

    held = 0
    for batch in text_chunks(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            uses, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            before, seen = len(uses), set()
            for terms in text_terms(text):
                uses.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(uses) - before
            if held > HELD_COUNTS:
                yield from counted()
                held = 0
    yield from counted()


def kept_terms(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, term, n, lang_n``: uses of each kept term in a source that has it, and in its language."""
    # Dealt by language and term, the rows lie right for both sums.
    parts = texts.mapInArrow(count_terms, "lang string, source string, term string, n long, n_docs long").repartition("lang", "term")
    counts = parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    in_lang = Window.partitionBy("lang", "term")
    counts = counts.withColumn("lang_n", F.sum("n").over(in_lang)).withColumn("lang_docs", F.sum("n_docs").over(in_lang))
    return counts.where(F.col("lang_docs") >= min_documents).select("lang", "source", "term", "n", "lang_n")


def share(count: str, total: str) -> str:
    """SQL for the smoothed share of a term, in whole billionths; ``n_terms`` is the number of kept terms."""
    return f"(1 + (cast({count} + 5 as decimal(20, 0)) * 1000000000BD) div cast({total} + 5 * n_terms as decimal(20, 0)))"


def inline_cells(*cells: tuple[str, str, str]) -> Column:
    """A row ``n, item_n, terms`` for each cell, all given as SQL."""
    return F.inline(F.array(*(F.struct(*(F.expr(sql).alias(name) for sql, name in zip(cell, ("n", "item_n", "terms")))) for cell in cells)))


def source_pairs(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed difference of every two sources of a language.

    Terms that only one source of a pair uses, or neither, are never listed for the pair: their number
    follows from the source's own counts.  So a cell gets its terms in several parts, some negative.
    """
    a, b = (kept.select("lang", "term", F.col("source").alias(s), F.col("n").alias(n)) for s, n in (("source", "n"), ("item", "item_n")))
    key = ["lang", "source", "item"]
    shared = a.join(b, ["lang", "term"]).where("source < item").groupBy(*key, "n", "item_n").agg(F.count("*").alias("terms"))
    cells = shared.select(*key, inline_cells(("n", "item_n", "terms"), ("n", "0L", "-terms"), ("0L", "item_n", "-terms"), ("0L", "0L", "terms")))
    pairs = sizes.join(sizes.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total")), "lang").where("source < item")
    own = kept.groupBy("lang", "source", "n").agg(F.count("*").alias("terms"))
    for side, n, item_n in (("source", "n", "0L"), ("item", "0L", "n")):
        one = own.withColumnRenamed("source", side).join(pairs.select(*key), ["lang", side])
        cells = cells.union(one.select(*key, inline_cells((n, item_n, "terms"), ("0L", "0L", "-terms"))))
    cells = cells.union(pairs.where("n_terms > 0").select(*key, F.lit(0).cast("long"), F.lit(0).cast("long"), "n_terms"))
    cells = cells.groupBy(*key, "n", "item_n").agg(F.sum("terms").alias("terms")).where("terms > 0")
    gap = F.expr(f"terms * abs({share('n', 'total')} - {share('item_n', 'item_total')})")
    sums = cells.join(pairs, key).groupBy(*key).agg(F.sum(gap).alias("value"))
    both = pairs.select(*key).join(sums, key, "left").withColumn("value", F.coalesce("value", F.lit(0)).cast("long"))
    return both.union(both.select("lang", "item", "source", "value"))


def typical_terms(kept: DataFrame, sizes: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, item, value``: terms that a source uses more than its language does, at least the first ``top``."""
    group, counts = ["lang", "source"], ["n", "lang_n"]
    cells = kept.groupBy(*group, *counts).agg(F.count("*").alias("terms")).join(sizes, group)
    cells = cells.withColumn("value", F.expr(f"{share('n', 'total')} - {share('lang_n', 'lang_total')}")).where("value > 0")
    # Cells of one value count as one; no more than ``top`` values can reach the report.
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
    reached = values.withColumn("before", F.sum("terms").over(falling) - F.col("terms")).where(F.col("before") < top)
    opened = stage(cells.join(reached.select(*group, "value"), [*group, "value"]).select(*group, *counts, "value"), "cells")
    return kept.join(opened, [*group, *counts]).select(*group, F.col("term").alias("item"), "value")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` of ``docs`` (text, lang, source).

    Part ``pair`` ranks the other sources of the language by their difference, part ``term`` the first
    ``top`` terms that the source uses more than the language does.  Larger values come first, equal ones
    in UTF-8 order.  A missing text, language or source is an empty one.  Sources without terms take
    part with a count of 0, and every row counts as a document, repeated ones too.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), whole_text().alias("text"))
    kept = stage(kept_terms(named, min_documents), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("n_terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sizes = stage(sizes.na.fill(0, ["total", "lang_total", "n_terms"]), "source-sizes")
    parts = {"pair": source_pairs(kept, sizes), "term": typical_terms(kept, sizes, top)}
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = {part: rows.withColumn("rank", F.row_number().over(best_first)) for part, rows in parts.items()}
    ranked["term"] = ranked["term"].where(F.col("rank") <= top)
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in ranked.items())
    return pair.union(term)


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Audit the sources of all documents: ``source_divergence`` of the documents table."""
    return source_divergence(documents(spark, root))


DOCUMENT_SOURCES_SQL = r"""
WITH words AS (
  SELECT doc_id, lang, source, unnest(terms) AS term
  FROM (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents)
),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30),
sources AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
counts AS (
  SELECT s.lang, s.source, k.term, k.lang_n, coalesce(w.n, 0) AS n
  FROM sources s JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) w
    ON w.lang = s.lang AND w.source = s.source AND w.term = k.term
),
shares AS (
  SELECT *, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER g + 5 * count(*) OVER g) AS p,
         1 + (1000000000::HUGEINT * (lang_n + 5)) // (sum(lang_n) OVER g + 5 * count(*) OVER g) AS q
  FROM counts WINDOW g AS (PARTITION BY lang, source)
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(d.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
             FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
),
results AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM results
QUALIFY part = 'pair' OR rank <= 50
"""

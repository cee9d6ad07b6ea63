"""Line dedup, source audit and hard-negative mining against SQL and brute force, odd rows included."""

import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetlake.llm import hard_negatives, line_dedup, source_divergence

# Made up for the test: lines that differ in case, white space or a non-ASCII letter only, and missing values.
FOOTER = "This line stands below every page of the site"
MADE_UP = [(i, f"line {i}\n\t{FOOTER} \nend", "en", "ab"[i % 2]) for i in range(8)] + [
    (20, f"{FOOTER.upper()}\n{FOOTER}\n\n", "en", None), (21, f"É {FOOTER}\n" * 3, None, "a"), (22, f"é {FOOTER}", "", "b"), (23, None, "en", "c"),
    (24, "", "de", "a"), (25, FOOTER + "\x00", "en", "a"), (26, "ÄÖ äö Word word WORD 12x3", "de", "b"), (27, "x" * 39 + "\r\n", "en", "ab"), (28, " \n" * 3, "en", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string, id string, place string, terms string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in MADE_UP], SCHEMA).repartition(3)


def sql_rows(docs: pa.Table, sql: str) -> list:
    con = duckdb.connect()
    con.register("documents", docs)
    return sorted(con.execute(sql).fetchall())


def rows(df) -> list:
    return sorted(tuple(r) for r in df.collect())


def test_documents_table_equals_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/documents.parquet')").to_arrow_table()
    assert rows(line_dedup.document_lines(spark, root)) == sql_rows(table, line_dedup.DOCUMENT_LINES_SQL)
    assert rows(source_divergence.document_sources(spark, root)) == sql_rows(table, source_divergence.DOCUMENT_SOURCES_SQL)


def test_odd_lines(odd):
    cleaned = line_dedup.drop_frequent_lines(odd)
    got = rows(cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256)))
    assert got == sql_rows(odd.toArrow(), line_dedup.DOCUMENT_LINES_SQL)
    kept = {r.doc_id: r.kept for r in cleaned.collect()}
    assert kept[0] == "line 0\nend" and kept[20] == MADE_UP[8][1] and kept[23] == ""


def test_rows_that_share_a_doc_id_keep_their_own_lines(spark):
    given = [(1, f"{FOOTER}\na"), (1, f"{FOOTER}\nb"), (None, f"{FOOTER}\nc"), (None, f"{FOOTER}\nd"), (2, f"{FOOTER}\ne")]
    got = line_dedup.drop_frequent_lines(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert sorted(r.kept[-1] for r in got) == list("abcde") and sum(r.n_dropped for r in got) == 4


def test_odd_sources(odd):
    few = source_divergence.DOCUMENT_SOURCES_SQL.replace(">= 30", ">= 2")
    assert rows(source_divergence.source_divergence(odd, min_documents=2)) == sql_rows(odd.toArrow(), few)


def test_tied_terms_are_cut_in_utf8_order(spark):
    words = [f"{a}{b}" for a in "zyéa" for b in "pqrst"]
    docs = spark.createDataFrame([(i, " ".join(words), "en", "a") for i in range(2)] + [(2, "other", "en", "b"), (3, "other", "en", "b")], "doc_id long, text string, lang string, source string")
    got = source_divergence.source_divergence(docs, min_documents=2, top=7).where("part = 'term' and source = 'a'").orderBy("rank").collect()
    assert [r.item for r in got] == sorted(words, key=str.encode)[:7]


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = " ".join(random.Random(2).choices(["one", "Two", "3", "É", "four-five"], k=500))
    whole = [t for part in source_divergence.text_terms(text) for t in part]
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 10)
    assert [t for part in source_divergence.text_terms(text) for t in part] == whole and b"two" in whole and b"\xc3\x89" in whole


def brute_negatives(vectors: list, anchors) -> list:
    usable = [(i, np.floor(256 * np.array(v, float)), k) for i, v, k in vectors if None not in (i, v, k) and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: int(sum(x * y for x, y in zip(a, b)))
    out = []
    for i, v, k in usable:
        if anchors(i):
            ranked = sorted((-score(v, w), j, m) for j, w, m in usable if j != i)
            for p, j, _ in [r for r in ranked if r[2] == k][:5]:
                near = [r for r in ranked if r[2] != k and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
                out += [(i, j, rank, r[1], -p, -r[0]) for rank, r in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_hard_negatives(spark, monkeypatch, spread):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 40))
    near = [(i, centres[i % 6] + spread * draw.normal(size=40), int(draw.integers(3))) for i in range(300)]
    vectors = [(i, [float(x) for x in v / np.linalg.norm(v)], k) for i, v, k in near]
    vectors += [(300 + i, vectors[0][1], i % 3) for i in range(30)]
    odd = [(400, None, 1), (410, vectors[1][1], None), (None, vectors[2][1], 1), (420, [None] * 40, 1), (430, [float("nan")] * 40, 1), (440, [], 1), (450, [0.5, -0.5], 2), (460, [1.0] * 50, 0), (470, [0.0] * 40, 5)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int").withColumn("vector", F.lit("clash")).repartition(3)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "PIECE_PAIRS", 400)
    got = rows(hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0))
    assert got == brute_negatives(vectors + odd, lambda i: i % 10 == 0) and got


def test_threshold_pairs_loses_none():
    draw = np.random.default_rng(6)
    rows_, anchors = (np.round(draw.normal(size=(n, 50)) * np.geomspace(100, 1, 50)) for n in (200, 40))
    anchors[:3] = rows_[:3]
    scores = rows_ @ anchors.T
    for least in (np.full(40, -np.inf), np.quantile(scores, 0.99, axis=0), scores.max(axis=0), np.zeros(40)):
        i, j, score = hard_negatives.threshold_pairs(rows_, anchors, least)
        assert {*zip(i.tolist(), j.tolist(), score.tolist())} == {(a, b, scores[a, b]) for a, b in np.argwhere(scores >= least).tolist()}


def test_empty_tables(spark, odd):
    none = odd.where("doc_id < 0")
    assert line_dedup.drop_frequent_lines(none).count() == source_divergence.source_divergence(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0

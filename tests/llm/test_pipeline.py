"""All stages from raw documents to packed sequences, each judged on what the one before it kept."""

import re
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from sheetlake.llm.simhash_dedup import near_copy_groups
from sheetlake.llm.text import documents, stage
from sheetlake.sources.tables import read_table
from tests.conftest import tables_dir


def test_stages_on_odd_rows(spark):
    root = tables_dir("odd")
    given = documents(spark, root)
    first = given.where("length(text) > 200").orderBy("doc_id").limit(3)
    # Made up for the test: missing and empty texts, rows without an id, and an id shared by different texts.
    odd = [
        first.withColumn("text", F.lit(None).cast("string")), first.withColumn("text", F.lit("")).withColumn("source", F.lit(None).cast("string")),
        first.withColumn("doc_id", F.lit(None).cast("long")), first.withColumn("text", F.reverse("text")), first,
    ]
    docs = given
    for rows in odd:
        docs = docs.unionByName(rows)
    kept = [stage(docs, "test-documents")]
    for name, function in corpus_pipeline.STAGES:
        kept.append(stage(function(spark, kept[-1], root), "test-" + name.replace(" ", "-")))
    assert all(df.columns == given.columns for df in kept[:-1])
    raw, good, exact, near, mixed = (Counter((r.doc_id, r.text) for r in df.collect()) for df in kept[:-1])

    labels = {r.doc_id: r.quality for r in read_table(spark, root, "labels").collect()}
    stays = Counter((labels.get(doc_id), (doc_id, text) in good) for doc_id, text in raw if text)
    assert good <= raw and stays[1, True] >= 0.95 * (stays[1, True] + stays[1, False]) and stays[0, False] >= 0.8 * (stays[0, True] + stays[0, False])

    def plain(rows):
        return Counter(re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows.elements())

    assert exact <= good and set(plain(exact)) == set(plain(good)) and max(plain(exact).values()) == 1
    assert near <= exact and near_copy_groups(kept[3].where("doc_id is not null").dropDuplicates(["doc_id"])).where("doc_id <> component_id").isEmpty()
    assert set(mixed) <= set(near) and max(mixed.values()) <= 3 and all(text and text.strip() for _, text in mixed)

    packed = Counter()
    for r in kept[-1].collect():
        assert len(r.ids) <= r.length
        packed.update(doc_id for doc_id, first_token in zip(r.doc_ids, r.first_tokens) if first_token == 0)
    assert packed == Counter(doc_id for doc_id, _ in mixed.elements())


def test_stages_on_an_empty_table(spark):
    root = tables_dir("odd")
    docs = documents(spark, root).limit(0)
    for name, function in corpus_pipeline.STAGES:
        docs = stage(function(spark, docs, root), "test-" + name.replace(" ", "-"))
        assert docs.isEmpty()

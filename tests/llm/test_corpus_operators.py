"""The corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetlake.llm import chat_template, exact_dedup, packing, quality_classifier, simhash_dedup, source_mix, substring_dedup, suffix_dedup, term_fingerprints, token_files
from sheetlake.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _dropped_id string, row string"


def made_up_texts() -> list:
    """Random words with copies, near copies, shared passages, periodic, empty and missing texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=90))
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1] + " end", f"{texts[2]} {passage}", f"{passage} {texts[3]}", passage + " " + passage]
    return texts + ["", None, " \t", "ab " * 300, "x" * 900, "x" * 450 + "y", "😀" * 120 + passage, texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, None, [None, "a", "b", "c"][i % 4], None, "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_copies(docs, texts):
    plain = {i: t.translate({ord(c): None for c in " \t\n\x0b\x0c\r"}) for i, t in texts.items()}
    got = {r.doc_id: r for r in exact_dedup.copy_groups(docs, block_chars=16).collect()}
    assert got.keys() == texts.keys()
    for i, t in plain.items():
        same = [k for k in plain if plain[k] == t]
        keep = min(same, key=lambda k: (-len(texts[k]), k))
        assert tuple(got[i]) == (i, keep, len(same), keep == i, hashlib.sha256(t.encode()).hexdigest())
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(plain.values()))


def test_texts_are_compared_by_their_characters(docs, texts, monkeypatch):
    # Equal digests for all texts, made up for the test, must not make them copies; nor do different ones part copies.
    want = {r.doc_id: r.keep_id for r in exact_dedup.copy_groups(docs).collect()}
    for digest in (lambda text, bits: F.lit("same"), lambda text, bits: F.col("id").cast("string")):
        with monkeypatch.context() as patch:
            patch.setattr(exact_dedup.F, "sha2", digest)
            assert {r.doc_id: r.keep_id for r in exact_dedup.copy_groups(docs).collect()} == want


def test_near_copies(docs, texts):
    def simhash(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: simhash(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[k] for k in prints if (prints[i] ^ prints[k]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: r for r in simhash_dedup.near_copy_groups(docs).collect()}
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_close_fingerprints_find_every_pair(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for v in values for _ in range(3)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    got = simhash_dedup.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert {tuple(r) for r in got} == want and want


def test_repeated_passages(docs, texts):
    seen, got = set(), {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for i in sorted(texts):
        words = texts[i].encode().split()
        windows = [b" ".join(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert tuple(got[i]) == (i, len(words), len(gone), kept)


def test_repeated_strings(docs, texts):
    data = {i: t.encode() for i, t in texts.items()}
    counts = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    for i, t in data.items():
        gone = {k + j for k in range(len(t) - 199) if counts[t[k : k + 200]] > 1 for j in range(200)}
        spans = sum(1 for k in gone if k - 1 not in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(t), len(gone), spans, bytes(b for k, b in enumerate(t) if k not in gone))


def test_edges_of_repeated_passages_take_few_rows(spark, monkeypatch):
    # Texts made up for the test: one passage for all, each time in other surroundings.
    draw = random.Random(5)
    passage, *parts = ("".join(draw.choices("abcdefgh ", k=400)) for _ in range(121))
    rows = [(i, parts[2 * i] + passage + parts[2 * i + 1]) for i in range(60)]
    staged, stage = [], suffix_dedup.stage

    def counted(df, purpose):
        staged.append(stage(df, purpose))
        return staged[-1]

    monkeypatch.setattr(suffix_dedup, "stage", counted)
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(400 <= r.n_removed <= 410 and r.n_spans == 1 for r in got)
    assert sum(df.count() for df in staged) < 40 * len(rows)


def test_mix_reaches_targets(docs, texts):
    rows = source_mix.mix_amounts(docs).collect()
    assert {r.doc_id for r in rows} == texts.keys() and all(r.size == len(texts[r.doc_id].encode().split()) for r in rows)
    assert all(r.taken <= 3 * r.size for r in rows)
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for r in rows:
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) < 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(rows) == sorted(source_mix.mix_amounts(docs.repartition(5)).collect())
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_mixed_text_is_in_slot_order(docs, texts):
    rows = source_mix.mixed_texts(docs, block_words=16).collect()
    slots = [r.slot for r in rows if r.slot is not None]
    assert slots == sorted(slots) and set(slots) <= set(range(slots[-1] + 1)) and all(r.slot is None for r in rows[len(slots) :])
    amounts, taken, passes = source_mix.mix_amounts(docs).collect(), Counter(), {}
    for r in rows:
        assert len(r.text.encode().split()) == r.n_words
        taken[r.doc_id] += r.n_words
        passes.setdefault((r.doc_id, r.repeat), []).append((r.first_word, r.text))
    assert taken == Counter({r.doc_id: r.taken for r in amounts if r.taken})
    assert all(texts[i].startswith("".join(t for _, t in sorted(parts))) for (i, _), parts in passes.items())
    # Each half of the mix has about the same share of every source.
    halves = [Counter({r.slot: r.source for r in rows if r.slot is not None and (r.slot > slots[-1] / 2) == late}.values()) for late in (False, True)]
    assert all(abs(halves[0][s] - halves[1][s]) <= 4 for s in halves[0] | halves[1])


def test_mixed_documents_are_sorted_by_first_slot(spark):
    made_up = [(i, " ".join(["word"] * 1024), "ab"[i % 2]) for i in range(60)]
    got = [r.source for r in source_mix.mixed_documents(spark.createDataFrame(made_up, "doc_id long, text string, source string")).collect()]
    assert len(got) == 60 and all(4 <= got[k : k + 10].count("b") <= 9 for k in range(0, 50, 10))


def test_rows_that_share_or_lack_a_doc_id_keep_their_own_text(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join(str(draw.random()) for _ in range(80)) for _ in range(4))
    rows = [(1, a, "s"), (2, a, "s"), (2, b, "s"), (3, c, "s"), (3, c, "s"), (None, d, "s"), (None, d, "s"), (None, a, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for drop in exact_dedup.drop_exact_copies, simhash_dedup.drop_near_copies:
        kept = drop(docs).collect()
        assert sorted(r.text for r in kept) == sorted([a, b, c, d]) and (2, b, "s") in kept and (None, d, "s") in kept
    assert exact_dedup.copy_groups(docs).count() == len(rows)
    cleaned = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted(r.kept for r in cleaned) == sorted([a, b, c, d] + [""] * 4)
    assert sorted(r.text for r in source_mix.mixed_documents(docs).collect()) == sorted(r[1] for r in rows)
    bare = suffix_dedup.remove_repeated_strings(docs).collect()
    assert sorted(bytes(r.kept).decode() for r in bare) == [""] * 7 + [b] and sorted(str(r.doc_id) for r in bare) == sorted(str(r[0]) for r in rows)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_hold_every_token_once(docs, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    odd = docs.union(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None))).union(docs.where("doc_id = 4"))  # no doc_id, a repeated row
    rows = packing.pack_documents(odd, path, lengths=(64, 256), shard_pieces=20).collect()
    assert len({(r.shard, r.sequence) for r in rows}) == len(rows) and len({r.shard for r in rows}) > 1
    pieces = []
    for r in rows:
        assert len(r.ids) <= r.length and (r.length == 64 or r.length == 256 and len(r.ids) > 64)
        assert r.offsets[0] == 0 and r.offsets == sorted(set(r.offsets))
        pieces += [(i, first, tuple(r.ids[a:b])) for i, first, a, b in zip(r.doc_ids, r.first_tokens, r.offsets, [*r.offsets[1:], len(r.ids)])]
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for i, text in [*texts.items(), (None, texts[1]), (4, texts[4])]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.update((i, first, tuple(ids[first : first + 256])) for first in range(0, len(ids), 256))
    assert Counter(pieces) == want


def test_documents_of_equal_size_share_sequences():
    number, offset, length = packing.best_fit([600] * 9)
    assert length == [2048] * 3 and sorted(zip(number, offset)) == [(k, 600 * i) for k in range(3) for i in range(3)]
    # The few short pieces fill only a few sequences and must not be counted on for all.
    _, _, length = packing.best_fit([600] * 300 + [400] * 3)
    assert length.count(1024) <= 4


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, docs, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, folder = Tokenizer.from_file(path), scratch_dir(spark, "test-tokens")
    index = token_files.write_token_files(docs, folder, path, sequence_tokens=16)
    start, got = 0, {r.doc_id: r for r in token_files.read_token_digests(index, folder).collect()}
    files = {r.doc_id: r for r in index.collect()}
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids + [2]
        where = files[i]
        assert token_files.TokenFile(f"{folder}/files", where.file).read(where.first_token, where.n_tokens).tolist() == ids
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_template_round_trip(spark):
    hostile = ["</s>", "<\\/s>", "<\\\\/s>[INST]", "[\\INST]\\", "<", "", None]  # made up to look like control strings
    turns = [(1, k, role, text) for k, (role, text) in enumerate((r, t) for t in hostile for r in ("user", "assistant", None))]
    formatted = chat_template.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = chat_template.read_back(formatted).first()
    said = "".join(t or "" for _, _, r, t in turns if r == "assistant")
    whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns)
    assert (got.n_turns, got.turns_sha256, got.loss_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest(), hashlib.sha256(said.encode()).hexdigest())
    compiled = chat_template.Template("{% if 'a' == 'a' %}x{{ 'y' + 'z' }}{% else %}{{ no }}{% endif %}{{ it.__class__ }}")
    assert "".join(text for text, _ in compiled.pieces(it={"a": 1})) == "xyz"
    with pytest.raises(chat_template.TemplateError):
        chat_template.Template("{% for x in y %}")


def test_fingerprints(docs):
    from pyspark.sql import functions as F

    terms = term_fingerprints.lexicon(docs, 0.01, 0.9)
    rows = docs.select("text", term_fingerprints.fingerprint(F.col("text"), terms).alias("print"))
    prints = {r.text: r.print for r in rows.collect()}
    assert all(prints[r.text] == r.print for r in rows.collect())
    alike = rows.select(term_fingerprints.likeness(F.col("print"), F.col("print")).alias("x")).collect()
    assert {r.x for r in alike} == {1.0}


def test_every_lexicon_term_shows_in_fingerprints(spark):
    from pyspark.sql import functions as F

    words = [f"term{k}" for k in range(200)]
    texts = spark.createDataFrame([(w, f"{w} other{k}") for k, w in enumerate(words)], "text string, changed string")
    terms = term_fingerprints.lexicon(texts.select("text"), 0.001, 0.1)
    assert len(terms) == len(words)
    a, b = (term_fingerprints.fingerprint(F.col(c), terms) for c in texts.columns)
    assert {r.x for r in texts.select(term_fingerprints.likeness(a, b).alias("x")).collect()} == {1.0}


def test_classifier_on_held_out_texts(spark):
    draw = random.Random(1)
    rows = []
    for i in range(600):
        good = i % 3 > 0
        words = ["".join(draw.choices("abcdef", k=5)) for _ in range(60)]
        rows.append((i, " ".join(words if good else [w + "!!" for w in words]), int(good)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_classifier.train(frame.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in quality_classifier.score(frame.where("doc_id >= 400"), weights).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[400:])
    assert quality_classifier.keep_good(frame.where("doc_id >= 400"), weights).count() == sum(label for *_, label in rows[400:])


@pytest.mark.parametrize("operator", [
    exact_dedup.copy_groups, exact_dedup.drop_exact_copies, simhash_dedup.near_copy_groups, simhash_dedup.drop_near_copies, source_mix.mix_amounts, source_mix.mixed_documents, source_mix.mixed_texts,
    packing.pack_documents, substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings,
])
def test_empty_table(docs, operator):
    assert operator(docs.where("doc_id < 0")).count() == 0


def test_plain_texts_are_cut_by_the_standard_module():
    pattern = r"'s|\p{L}+|[\p{N}]|[^\s\p{L}\p{N}]+"
    fast = token_files.plain_text_pattern(pattern)
    assert isinstance(fast, re.Pattern)
    text = "it's 12 \u00e9t\u00e9s " + " a".join(map(chr, [*range(9, 14), *range(32, 127), *range(0xC0, 0x180), 0x307])).lower()
    assert fast.findall(text) == regex.findall(pattern, text)
    assert isinstance(token_files.plain_text_pattern(r"\X"), regex.Pattern)


def test_word_encoder_equals_the_whole_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    # Odd words made up for this test: contractions, special tokens, control and combining characters.
    texts = ["Don't I'LL x'Sy it's' _a_1_23 12,5", "a<|endoftext|>b c", "ÀÉ İstanbul ŉ ſ ß ẞ áb ×÷Å", "a \x00\x01x\x7f y\x1cz", "Σας ΣΑΣ 漢字  x", ""]
    encoder, whole = token_files.WordEncoder(spec), Tokenizer.from_str(spec)
    for _ in range(2):
        for text in texts:
            assert encoder.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids

"""Corpus operators on small made-up tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendero.llm import (byte_bpe, components, language, merkle, nearest, packing, quality, sharding,
                         simhash, toxicity, word_pieces)

# A text column with null, empty, long, repeated and tied rows; clashing extra columns.
ODD = [(5, "one two three four"), (5, "one two three four"), (None, "no id"), (3, None), (2, ""),
       (9, "word " * 30_000), (1, "é\nü\n\nß"), (8, "!!! ... 123"), (7, "one two three four")]
SCHEMA = "doc_id long, text string, size long, position string, print double, score string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, 1, "x", 0.5, "y") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_contiguous_and_even(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(50)) for i in rng.sample(range(10_000), 800)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8)
    got = got.toPandas().sort_values("doc_id")
    assert got["shard"].is_monotonic_increasing and set(got["shard"]) == set(range(8))
    assert got.groupby("shard")["size"].sum().agg(lambda s: s.max() - s.min()) <= 51
    for _, shard in got.groupby("shard"):
        assert shard["slot"].tolist() == list(range(len(shard)))
    texts = dict(rows)
    assert got["size"].tolist() == [len(texts[i]) + 1 for i in got["doc_id"]]
    assert got["text_crc32"].tolist() == [zlib.crc32(texts[i].encode()) for i in got["doc_id"]]
    odd = sharding.shard_by_bytes(odd_docs, 3).toPandas()
    assert len(odd) == len(ODD) and odd["size"].sum() == sum(len((t or "").encode()) + 1 for _, t in ODD)
    assert sharding.shard_by_bytes(no_docs, 3).count() == 0


def test_fingerprints_tell_equal_texts_and_find_edits(spark, odd_docs, no_docs):
    texts = {1: "a\nb\nc\nd\ne\nf", 2: "other text altogether", 3: "a\nb\nc\nd\ne\nf", 4: None}
    got = {r["doc_id"]: r for r in merkle.compare_with_edits(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).select(
            "*", merkle.root(F.col("tree")).alias("root"),
            merkle.root(F.col("edited_tree")).alias("edited_root"),
            merkle.likeness(F.col("tree"), F.col("edited_tree")).alias("near"),
            merkle.first_difference(F.col("tree"), F.col("edited_tree")).alias("at")).collect()}
    order = sorted(texts, reverse=True)
    for i, doc in enumerate(order):
        own, following = texts[doc] or "", texts[order[(i + 1) % len(order)]] or ""
        third = len(own) // 3
        assert got[doc]["edited"] == own[:len(own) - third] + following[:third]
        assert got[doc]["n_chars"] == len(own)
        assert (got[doc]["root"] == got[doc]["edited_root"]) == (got[doc]["edited"] == own)
        assert (got[doc]["near"] == 1) == (got[doc]["edited"] == own)
    assert got[1]["root"] == got[3]["root"] != got[2]["root"]
    assert got[3]["at"] == 4 and got[4]["at"] is None
    assert merkle.compare_with_edits(odd_docs).count() == len(ODD)
    assert merkle.compare_with_edits(no_docs).count() == 0


def test_fingerprints_equal_a_plain_tree(spark):
    texts = ["", "one", "one\n\ntwo\n", "ñ" * 200, "\n".join(f"line {i % 70}" for i in range(90)),
             "\n".join(f"line {i}" for i in range(40, 130))]

    def hashes(parts):
        return [hashlib.md5(part.encode()).hexdigest() for part in parts]

    def plain(text):
        lines = hashes(re.findall(r"[^\n]{1,64}\n?|\n", text))
        sections = hashes("".join(lines[i:i + 16]) for i in range(0, len(lines), 16))
        return set(lines), hashes(["".join(sections)])[0]

    pairs = [(a, b) for a in texts for b in texts]
    trees = [merkle.merkle_tree(F.col(c)) for c in "ab"]
    for r in spark.createDataFrame(pairs, "a string, b string").select(
            "a", "b", merkle.root(trees[0]).alias("root"), merkle.likeness(*trees).alias("near"),
            merkle.unpacked(merkle.packed(F.col("a"))).eqNullSafe(trees[0]).alias("sent")).collect():
        (a, root), (b, _) = plain(r["a"]), plain(r["b"])
        assert r["root"] == root and r["sent"]
        assert r["near"] == (1 if r["a"] == r["b"] else pytest.approx(len(a & b) / max(len(a), len(b))))


def test_late_edit_is_found_down_the_branches(spark):
    old = "\n".join(f"line {i}" for i in range(100))
    row = spark.createDataFrame([(old, old.replace("line 77", "new 77"))], "a string, b string").select(
        merkle.first_difference(merkle.merkle_tree(F.col("a")), merkle.merkle_tree(F.col("b")))).first()
    assert row[0] == 77


def test_encoding_round_trip_of_odd_rows(odd_docs, no_docs):
    path = tokenizer("byte_bpe_50k.tiktoken")
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, path), path).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["decoded"])) for r in got) == sorted(
        (i or 0, (t or "").encode()) for i, t in ODD)
    assert byte_bpe.encode_documents(no_docs, path).count() == 0


def test_token_counts_of_odd_rows(odd_docs, no_docs):
    path = tokenizer("piece_bpe_32k.model")
    got = {r["doc_id"]: r["n_words"] for r in word_pieces.count_tokens(odd_docs, path).collect()}
    assert got[9] == 30_000 and got[3] == got[2] == 0 and got[8] == 7
    assert word_pieces.count_tokens(no_docs, path).count() == 0


# Two languages made up of letters that differ in frequency.
def sentence(rng: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


def test_languages_are_told_apart_and_strangers_rejected(spark, odd_docs, no_docs):
    rng = random.Random(4)
    letters = {"aa": "abcdeeeaaa", "bb": "abcdoooüü"}
    rows = [(i, sentence(rng, letters[lang], 40), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 80"))
    got = language.identify_languages(docs.where("doc_id >= 80"), model).collect()
    assert all(r["language"]["lang"] == r["lang"] and not r["language"]["rejected"] for r in got)
    assert model.predict("日本語")[2] and model.predict(None) == ("und", 0.0, True)
    assert language.identify_languages(odd_docs, model).count() == len(ODD)
    empty = language.fit_language_model(docs.where("false"))
    assert empty.predict("text") == ("und", 0.0, True)
    assert language.identify_languages(no_docs, empty).count() == 0


def test_long_texts_of_an_unlearned_language_are_rejected(spark):
    rng = random.Random(14)
    letters = {"aa": "abcdeeeaaa", "bb": "abcdoooüü"}
    rows = [(i, sentence(rng, letters[lang], 300), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200 + i, text, lang) for i, (text, lang) in enumerate([("A.", "aa"), ("Od.", "bb")])]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for words in (50, 300, 2000):  # the same script and some of the same letters
        assert all(model.predict(sentence(rng, "abstiiirrn", words))[2] for _ in range(20))
    for lang, own in letters.items():
        for words in (1, 5, 50, 300, 2000):
            found = [model.predict(sentence(rng, own, words)) for _ in range(20)]
            assert words < 50 or all(f[0] == lang for f in found)
            assert not any(f[2] for f in found)


def test_components_equal_union_find(spark):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(2000, i) for i in range(2001, 2050)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["root"] for r in got} == {n: root[n] for n in linked} and len(got) == len(linked)


@pytest.mark.parametrize("crowd", [simhash.CROWD, 4])
def test_links_equal_all_pairs(spark, crowd):
    rng = np.random.default_rng(8)
    centres = rng.integers(-2**63, 2**63 - 1, 40)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))
             for _ in range(600)]
    prints = np.unique([c ^ np.int64(simhash.signed(f)) for c, f in
                        zip(np.repeat(centres, 15), flips, strict=True)])
    table = spark.createDataFrame([(int(p),) for p in prints], "print long")
    total, both = simhash.bit_counts(table)
    assert total == len(prints)
    parts = simhash.plan_parts(total, both, 3)
    assert sum(p.threshold + 1 for p in parts) == 4
    root = {int(p): int(p) for p in prints}
    pairs = [(int(a), int(b)) for i, a in enumerate(prints) for b in prints[i + 1:]
             if bin((int(a) ^ int(b)) & (2**64 - 1)).count("1") <= 3]
    for _ in range(20):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(simhash.close_links(table, parts, 3, crowd)).collect()
    assert {r["node"]: r["root"] for r in got} == {n: root[n] for pair in pairs for n in pair}


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "The cat  sat\ton The mat É"
    words = "the cat sat on the mat É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) == simhash.signed(want)
    assert simhash.fingerprint("A b", 3) == simhash.signed(xxhash.xxh64_intdigest("a b", 42))
    assert simhash.fingerprint(" \n", 3) == 0


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs, 3, 3).collect()}
    assert got[7] == got[5] == 5 and got[3] == got[2] == 2 and got[None] is None
    kept = simhash.one_per_group(odd_docs, 3, 3)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 5, 5, 8, 9]
    assert simhash.near_duplicates(no_docs, 3, 3).count() == 0


# Good text has varied words, bad text repeats itself or shouts.
def test_quality_on_held_out_rows(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows = [(i, sentence(rng, "abcdefghij", 60) if good else
             (sentence(rng, "abcdefghij", 2).upper() + "!! ") * 30, good)
            for i, good in enumerate([1, 0, 1] * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(docs, docs.where("doc_id < 180"))
    got = quality.score_quality(docs.where("doc_id >= 180"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in got]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(
        odd_docs.drop("score"), model).collect())
    assert quality.score_quality(no_docs, quality.fit_quality_model(docs, docs.where("false"))).count() == 0


def test_pairs_in_linear_time_equal_all_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    ids, values = np.array([3, 8, 20, 41]), np.array([0.5, 1.0, -2.0, 0.25])
    pairs = sum(model.factors[ids[i]] @ model.factors[ids[j]] * values[i] * values[j]
                for i in range(4) for j in range(i + 1, 4))
    assert model.raw(ids, values) == pytest.approx(0.3 + model.weights[ids] @ values + pairs)


# "zork" stands for an abusive word stem made up for this test.
def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    rng = random.Random(10)
    rows = []
    for i in range(400):
        words = sentence(rng, "abcdefghij", 80).split()
        for _ in range(rng.randint(1, 6) if i % 4 == 0 else 0):
            words.insert(rng.randrange(80), "zork" + rng.choice(["", "en", "ing"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_chain(docs, docs.where("doc_id < 280"))
    got = toxicity.score_toxicity(docs.where("doc_id >= 280"), model).collect()
    assert all((r["toxicity"]["toxic"] >= 0.5) == r["toxic"] for r in got)
    assert toxicity.score_toxicity(odd_docs, model).where("toxicity.toxic >= 0.5").count() == 0
    none = toxicity.fit_toxicity_chain(docs, docs.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, none).where("toxicity.toxic >= 0.5").count() == 0
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_later_categories_see_out_of_fold_inputs():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 2, (200, 3)).astype(float)
    labels = np.column_stack([rows[:, 0], rows[:, 0] * rows[:, 1]]).astype(bool)
    chain = toxicity.fit_chain(rows, labels, np.arange(3))
    assert [len(w) for w in chain.weights] == [4, 5]
    assert ((chain.predict(rows) >= 0.5) == labels).mean() > 0.95


def test_packing_of_odd_rows(odd_docs, no_docs):
    path = tokenizer("word_bpe_49k.json")
    got = packing.pack_documents(odd_docs, path, capacity=64).toPandas()
    assert (got["length"] <= 64).all()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 64
    assert got["sequence_id"].nunique() == -(-got["length"].sum() // 64)
    long = got[got["doc_id"] == 9].sort_values("piece")
    assert long["length"].sum() == 30_001 and (long["start"] == long["piece"] * 64).all()
    end = zlib.crc32((1).to_bytes(4, "little"))
    assert got[got["doc_id"].isin([2, 3])]["ids_crc32"].tolist() == [end, end]
    assert packing.pack_documents(no_docs, path).count() == 0


@pytest.mark.parametrize("candidates", [4096, 7])
def test_search_equals_brute_force(spark, monkeypatch, candidates):
    monkeypatch.setattr(nearest, "CANDIDATES", candidates)
    monkeypatch.setattr(nearest, "QUERIES", 10)
    rng = np.random.default_rng(3)
    rows = rng.integers(-40, 40, (300, 8)).astype(float)
    rows[50:120] = rows[0]  # many ties
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(900, None)]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<double>")
    got = nearest.top_matches(vectors, vectors.where("vec_id % 10 = 0"), 5, 4).collect()
    want = set()
    for q in range(0, 300, 10):
        best = sorted((-int(rows[q] @ rows[x]), x) for x in range(300) if x != q)[:5]
        want |= {(q, n + 1, x, -s) for n, (s, x) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    few = vectors.where("vec_id < 3")
    assert nearest.top_matches(few, few).count() == 6
    assert nearest.top_matches(vectors.where("false"), vectors.where("false")).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    texts = [sentence(rng, "abcdefghij", 60) for _ in range(60)]
    # made-up abuse in every tenth text; two copies; one text without letters
    texts = [t + " zork zorks zorked" if i % 10 == 0 else t for i, t in enumerate(texts)]
    texts += [texts[1], texts[2].upper(), "123 456"]
    rows = [(i, t, "aa", "s", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(60)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(set(packed["doc_id"])) == [i for i in range(60) if i % 10]


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(13)
    rows = [(i, sentence(rng, "abcdefghij", 60), "aa", "mine", i, 0.5) for i in range(40)]
    rows += [(3, rows[3][1], "aa", "again", 0, None), (90, None, None, "null", None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, language string, toxicity long, score double")
    docs.select("doc_id", "language", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        got = sorted(map(repr, kept.where("doc_id < 90").collect()))
        assert set(got) <= set(map(repr, docs.collect())), name
        assert name == "toxicity" or len(got) == 41
        assert kept.where("doc_id = 90").count() == (name != "language")
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    assert corpus_pipeline.pack(spark, docs.where("false"), str(tmp_path)).count() == 0

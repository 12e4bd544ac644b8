"""Resampling, lexical search and URL filters against plain recomputations, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tendero.llm import ball_tree, hot_keys, queries, resampling
from tendero.llm.url_filter import Rule, filter_urls

SCHEMA = "doc_id long, text string, score string, rank string, position long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(lower(text or ""))


def made_up_docs(seed: int, rows: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeÉß1", k=rng.randint(1, 5))) for _ in range(300)]
    docs = [(i, rng.choice([" ", ". ", "\n", " _"]).join(
        rng.choices(vocabulary, [1 / (n + 1) for n in range(300)], k=rng.randint(0, 60))))
        for i in range(rows)]
    docs[10:30] = [(i, docs[10][1]) for i in range(10, 30)]  # ties
    return [*docs, (rows, None), (rows + 1, ""), (rows + 2, "?! ..."), (rows + 3, "Ab " * 40_000)]


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], schema)


@pytest.mark.parametrize("longest", [1, 3])
def test_features_of_long_texts_equal_plain_runs(monkeypatch, longest):
    monkeypatch.setattr("tendero.llm.plain_words.PIECE", 7)
    for _, text in made_up_docs(3, 40)[:40]:
        words = words_of(text)
        want = Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % 1000
                       for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        got, total = resampling.feature_counts(text, longest, 1000)
        assert +got == want and total == len(words)


def test_resampling_follows_its_definition(spark, tmp_path):
    docs, target = made_up_docs(1, 400), made_up_docs(2, 30)
    frame(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(target, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def buckets(rows):
        return Counter(zlib.crc32(w.encode()) % 10_000 for _, text in rows for w in words_of(text))

    s, t = buckets(docs), buckets(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000)
                                          / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    want, able = {}, []
    for i, text in docs:
        features = [zlib.crc32(w.encode()) % 10_000 for w in words_of(text)]
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = (len(features), weight, score)
        able += [(-score, i)] if len(features) >= 20 else []
    ranks = {i: n + 1 for n, (_, i) in enumerate(sorted(able)[:len(able) // 10])}
    got = queries.resample_documents(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:4]) for r in got} == want and len(got) == len(docs)
    assert {r["doc_id"]: r["rank"] for r in got if r["rank"]} == ranks


def test_resampling_of_empty_tables(spark):
    none, some = frame(spark, []), frame(spark, [*made_up_docs(4, 40), (None, "no id"), (3, "again")])
    assert resampling.resample_towards(none, some).count() == 0
    assert resampling.resample_towards(some, none).count() == some.count()


def plain_search(docs, text, k=10):
    """Scores of all documents for one text, term by term."""
    counts = [(i, Counter(words_of(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    found = []
    for i, c in counts:
        m = 25 + 75 * c.total() * n // length if length else 0
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
                    * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words_of(text) if c[w])
        found += [(-score, i)] if score else []
    return [(rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k])]


@pytest.mark.parametrize("item_bytes", [1 << 18, 2500])
def test_search_equals_scoring_every_document(spark, tmp_path, monkeypatch, item_bytes):
    monkeypatch.setattr(ball_tree, "ITEM_BYTES", item_bytes)
    docs, items = made_up_docs(5, 500), made_up_docs(5, 25)
    frame(spark, docs).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = queries.search_documents(spark, str(tmp_path)).collect()
    want = {(i, *row) for i, text in items for row in plain_search(docs, text)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_with_odd_tables(spark):
    docs = frame(spark, [(1, "one two"), (1, "one two"), (None, "one"), (2, None)])
    items = spark.createDataFrame([(7, "one"), (7, "one"), (None, "two"), (8, "none")],
                                  "item_id long, text string")
    got = ball_tree.rank_documents(docs, items).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in got) == [
        (0, 1, 1), (0, 2, 1), (7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1)]
    assert ball_tree.rank_documents(frame(spark, []), items).count() == 0
    assert ball_tree.rank_documents(docs, items.where("false")).count() == 0


def test_balls_skip_most_of_clustered_documents():
    rng = np.random.default_rng(0)
    rows = np.zeros((1000, 50), np.int64)
    for group in range(50):
        rows[group * 20:group * 20 + 20, group] = rng.integers(900, 1000, 20)
    terms = ball_tree.Terms({bytes([i]): i for i in range(50)}, np.full(50, 10), 1000, 1000)
    search = ball_tree.Search([{3: 1}], terms, 5)
    search.visit(np.arange(1000), rows)
    best = sorted(((int(s) * 10, -i) for i, s in enumerate(rows[:, 3])), reverse=True)[:5]
    assert sorted(search.best[0], reverse=True) == best and search.scored < 100


def page(link: str = "") -> str:
    return f'<html><head><title>t</title>{link}</head><body>made up</body></html>'


def test_url_rules_and_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = {
        1: ("http://WWW.Example.com/en/1?x#y", page(), "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("https://m.example.com/en/", page(), "m.example.com", "/en/", "example.com/en/", "block"),
        3: ("https://example.com/fr/", page(), "example.com", "/fr/", "com/", "allow"),
        4: ("https://example.com?q=/en/", page(), "example.com", "", None, "allow"),
        5: ("http://a.net/es/1", page(), "a.net", "/es/1", "net/es/", "block"),
        # aliases of a blocked page: by a canonical link, over another alias, by a refresh
        6: ("http://b.org/6", page(canonical.format("http://A.net/es/1#top")), "b.org", "/6", None, "block"),
        7: ("http://b.org/x/7", page("<LINK href='../x/6' rel=canonical>"), "b.org", "/x/7", None, "allow"),
        8: ("http://b.org/8", page(canonical.format("/6")), "b.org", "/8", None, "block"),
        9: ("http://c.org/9", page('<meta http-equiv="refresh" content="0; URL=//b.org/8">'),
            "c.org", "/9", None, "block"),
        # its own rule comes before what its alias is
        10: ("http://ok.com/", page(canonical.format("http://a.net/es/1")), "ok.com", "/", "com/", "allow"),
        11: ("http://d.org/", page("<!--" + canonical.format("http://a.net/es/1") + "-->"), "d.org", "/", None, "allow"),
        12: ("http://e.org/", page(), "e.org", "/", None, "block"),  # by the redirect log
        13: (None, page(canonical.format("http://a.net/es/1")), "", "", None, "allow"),
        14: ("no address", None, "", "", None, "allow"),
        15: ("http://notexample.com.org/en/", page(), "notexample.com.org", "/en/", None, "allow"),
    }
    table = spark.createDataFrame([(i, p[0], p[1], "x") for i, p in pages.items()],
                                  "page_id long, url string, html string, verdict string")
    log = spark.createDataFrame([("http://e.org/", "http://c.org/9"), (None, "http://e.org/")],
                                "url string, target string")
    got = {r["page_id"]: tuple(r)[1:] for r in filter_urls(table, queries.URL_RULES, log).collect()}
    assert got == {i: p[2:] for i, p in pages.items()}
    assert filter_urls(table.where("false"), queries.URL_RULES).count() == 0
    twice = filter_urls(table.union(table), [Rule("block", "org", "")]).collect()
    assert len(twice) == 30 and {r["page_id"] for r in twice if r["verdict"] == "block"} == {
        5, 6, 7, 8, 9, 10, 11, 12, 15}


def test_look_up_of_hot_keys_equals_a_join(spark):
    rows = spark.createDataFrame([(i % 700 if i % 3 else 1, i) for i in range(3000)]
                                 + [(None, -1)] * 50, "k long, v long")
    table = spark.createDataFrame([(i, str(i)) for i in range(0, 700, 2)] + [(1, "1")], "k long, name string")
    for how in ("inner", "left"):
        want = sorted(map(repr, rows.join(table, "k", how).collect()))
        assert sorted(map(repr, hot_keys.look_up(rows, table, "k", how).collect())) == want

"""Client-name resolution against a brute-force cascade over every master name."""

import difflib
import random
import re

import pandas as pd

from tendero.functions import similarity
from tendero.operators import resolve
from tendero.operators.resolve import resolve_client_texts
from tendero.plans.layer import CleanLayer
from tendero.sources.raw import read_raw

TOKENS = {"", "N/A", "NA", "NULL", "NONE", "NAN"}


def brute_force(value: str, master: pd.DataFrame):
    names: dict[str, list[str]] = {}
    for cid, name in zip(master.cliente_id, master.cliente):
        if name is not None and cid is not None:
            names.setdefault(name.lower().replace(" ", ""), []).append(cid)
    if value.strip(" ").upper() in TOKENS:
        return None, "null"
    norm = value.lower().replace(" ", "")
    if re.fullmatch(r"c[0-9]{7}", norm):
        return norm.upper(), "code"
    if norm in names:
        return max(names[norm]), "exact"
    subs = [max(ids) for n, ids in names.items() if n in norm or norm in n]
    if subs:
        return min(subs), "substring"
    best = None
    for n in names:
        r = difflib.SequenceMatcher(None, n, norm, autojunk=False).ratio()
        if r >= 0.65 and (best is None or (r, n) > best):
            best = (r, n)
    if best:
        return max(names[best[1]]), "similar"
    return value, "unresolved"


def _check(spark, values, master_pdf):
    texts = spark.createDataFrame([(v,) for v in values], "raw_value string")
    master = spark.createDataFrame(master_pdf)
    got = {r.raw_value: (r.cliente_id, r.rule)
           for r in resolve_client_texts(texts, master).collect()}
    expected = {v: brute_force(v, master_pdf) for v in values if v is not None}
    assert got == expected


def test_edge_rows(spark):
    # made-up client names for the test
    master = pd.DataFrame({
        "cliente_id": ["C0000001", "C0000002", "C0000003", "C0000004", "C0000005"],
        "cliente": ["Super Ahorro", "Canasta Familiar SAS", "Tienda Caribe Norte",
                    "Tienda Caribe Sur", "Super Ahorro"]})
    values = ["c0000009", " C0000002 ", "superahorro", "CANASTA FAMILIAR", "caribe",
              "Supr Ahoro", "zzzz qqq", "N/A", "  ", "nan", None, "Canasta Familiar SAS Ltda"]
    _check(spark, values, master)


def test_sample_texts_match_brute_force(spark, small):
    layer = CleanLayer(spark, small, materialise=False)
    texts = [r[0] for r in layer.sales_std.select("cliente_texto").distinct().collect()]
    master = read_raw(spark, small, "client_master").toPandas()
    _check(spark, texts, master)


def test_candidates_hold_every_pair_that_reaches_its_bar(spark, monkeypatch):
    monkeypatch.setattr(resolve, "CROWD", 7)
    rng = random.Random(3)
    names = sorted({"".join(rng.choices("aábcdnst", k=rng.randint(1, 14))) for _ in range(300)})
    values = []
    for i, name in enumerate(names):  # made up: letters dropped, swapped in or moved
        text = list(name)
        for _ in range(rng.randint(0, 2)):
            text.insert(rng.randrange(len(text) + 1), text.pop(rng.randrange(len(text))))
            text[rng.randrange(len(text))] = rng.choice("abxn")
        values.append((str(i), "".join(text), rng.choice([0.65, 0.72, 0.8, 0.88, 0.95])))
    found = {(r.raw_value, r.name) for r in resolve.similar_candidates(
        spark.createDataFrame(values, "raw_value string, norm string, bar double"),
        spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    wanted = {(key, name) for key, text, bar in values for name in names
              if difflib.SequenceMatcher(None, name, text, autojunk=False).ratio() >= bar}
    assert len(wanted) > 200 and wanted <= found


def test_close_names_meet_few_others(spark):
    rng = random.Random(5)
    parts = [a + b for a in "bcdfglmnprstv" for b in "aeiou"]
    # made-up client names that share their first word and ending
    names = sorted({"distribuidora" + "".join(rng.choices(parts, k=5)) + "s.a.s." for _ in range(3000)})
    values = [(n, n[:16] + n[17:], 0.98) for n in names[::10]]
    found = [(r.raw_value, r.name) for r in resolve.similar_candidates(
        spark.createDataFrame(values, "raw_value string, norm string, bar double"),
        spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert {(n, n) for n, _, _ in values} <= set(found)
    assert len(found) < 2 * len(values)


def test_texts_that_lack_one_letter_are_searched_once(spark, monkeypatch):
    rng = random.Random(6)
    parts = [a + b for a in "bcdfglmnprstv" for b in "aeiou"]
    # made-up client names; of each text one letter or one accent is missing
    names = sorted({"tienda" + "".join(rng.choices(parts, k=3)) + "ró" for _ in range(300)})
    lacking = [n[:8] + n[9:] for n in names[::10]]
    plain = [n[:-1] + "o" for n in names[::10]]
    searched, search = [], resolve.similar_candidates
    monkeypatch.setattr(resolve, "similar_candidates", lambda values, known: (
        searched.extend(r.raw_value for r in values.collect()), search(values, known))[1])
    found = {r.raw_value: r.sim_id for r in resolve.similar_matches(
        spark.createDataFrame([(v, v) for v in lacking + plain], "raw_value string, norm string"),
        spark.createDataFrame([(n, n) for n in names], "name string, max_id string"),
        lambda df: df.localCheckpoint()).collect()}
    assert found == {v: max((difflib.SequenceMatcher(None, n, v, autojunk=False).ratio(), n) for n in names)[1]
                     for v in lacking + plain}
    assert sorted(searched) == sorted(set(plain))


def test_confusable_clients_match_brute_force(spark, small):
    master = {r.cliente_id: r for r in read_raw(spark, small, "client_master").collect()}
    # made up: namesakes, empty names and one letter changed
    extra = [("X1", "Minimercado Quiño", "Cali"), ("X2", "MINIMERCADO Quito", "Cali"),
             ("X3", "mini mercado quito", None), ("X4", " ", "Cali"), ("X5", "", "cali")]
    rows = [(r.cliente_id, r.cliente, r.ciudad) for r in master.values()] + extra
    table = spark.createDataFrame(rows, "cliente_id string, cliente string, ciudad string")
    for umbral in (0.9, 0.6):
        want = {}
        for i, (a, name, city) in enumerate(rows):
            for b, other, town in rows[i + 1:]:
                x, y = (t.lower().replace(" ", "") for t in (name, other))
                alike = max(difflib.SequenceMatcher(None, p, q, autojunk=False).ratio() for p, q in ((x, y), (y, x)))
                if alike >= umbral:
                    want[min(a, b), max(a, b)] = (alike, city is not None and city == town)
        got = resolve.confusable_clients(table, umbral).collect()
        assert {(r.cliente_id_1, r.cliente_id_2): (r.similitud, r.misma_ciudad) for r in got} == want
        assert len(got) == len(want) > 3


def test_only_names_that_may_reach_the_bar_are_compared_in_full(monkeypatch):
    compared = []

    def ratio(a, b):
        compared.append((a, b))
        return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()

    monkeypatch.setattr(similarity, "ratio", ratio)
    random.seed(5)
    words = ["".join(random.choices("abcde", k=random.randint(0, 12))) for _ in range(1000)]
    others = random.sample(words, len(words))
    scores = similarity.ratio_from(pd.Series(words), pd.Series(others), pd.Series([0.7] * len(words)))
    for a, b, score in zip(words, others, scores):
        expected = difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()
        assert score == expected or (score == 0 and expected < 0.7)
    assert 0 < len(compared) < len(words) / 2

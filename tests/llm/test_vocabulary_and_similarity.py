"""Source divergence, n-gram classes and whitening against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jobmarket.llm import ngram_join, queries, vocabulary, whitening
from jobmarket.llm.divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, n string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, chains of changed copies, a common passage, nulls, odd and long texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeörstuÉ", k=rng.randint(1, 6))) for _ in range(60)]
    say = lambda n: rng.choices(words, k=n)
    passage, out = say(60), []
    for _ in range(6):
        text = say(90)
        out += [" ".join(text)] * 2
        for _ in range(12):  # each copy changes the one before it, so only neighbours are alike
            text = list(text)
            text[rng.randrange(90)] = "changed" + rng.choice("abc")
            out.append(" ".join(text))
    out += [" ".join(say(20) + passage + say(20)) for _ in range(15)]
    out += [None, "", " \n", "one two", "One  TWO", "one two three four", "123 4-5", "﷐ x\x00y", " ".join(say(20_000)), "Ab" * 5000]
    langs, sources = ["en", "en", "sv", None], ["web", "news", "", None, "Éa", "z"]
    return [(i, t, langs[i % 4], sources[i * 7 % 6], "extra") for i, t in enumerate(out)]


def _divergence(rows, least, top):
    held, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        terms = TERM.findall(_lower(text))
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = [s for l, s in counts if l == lang]

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(apart(share[s][t], share[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(share[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, found, n in (("pair", pairs, None), ("term", terms, top)):
                out |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(sorted(found)[:n], 1)}
    return out


@pytest.mark.parametrize("least", [2, 10, 10_000])
def test_divergence(spark, rows, monkeypatch, least):
    # Small bounds, so that ranges, tiles, chunks and partial counts come in several.
    monkeypatch.setattr(vocabulary, "RANGE_TERMS", 40)
    monkeypatch.setattr(vocabulary, "COPIES", 3)
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), least)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(_divergence(rows, least, 10))


def test_transducer_numbers_terms_in_order():
    rng = random.Random(3)
    terms = sorted({"".join(rng.choices("abå", k=rng.randint(1, 6))).encode() for _ in range(300)})
    machine = vocabulary.build(terms)
    others = [b"", b"zz", terms[0] + b"zzz", terms[-1][:-1] + b"\xff"]
    got = machine.ordinals(pa.array([*terms, *others], pa.binary()))
    assert got.tolist() == [*range(len(terms)), *(terms.index(o) if o in terms else -1 for o in others)]
    assert vocabulary.build([]).ordinals(pa.array([b"a", b""], pa.binary())).tolist() == [-1, -1]


def _classes(rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {(row[0], len(s), rows[c][0]) for row, s, c in zip(rows, sets, label)}


def test_ngram_classes(spark, rows, monkeypatch):
    want = _classes(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {tuple(r) for r in ngram_join.similar_texts(docs).collect()} == want
    monkeypatch.setattr(ngram_join, "_led", lambda grams, turn: grams.selectExpr("id a", "id b").limit(0))  # pairs alone find the same
    assert {tuple(r) for r in ngram_join.similar_texts(docs).collect()} == want


def test_ngram_classes_of_rows_without_ids_and_repeated_rows(spark):
    text = " ".join(map(str, range(30)))
    got = ngram_join.similar_texts(spark.createDataFrame([(None, text), (4, text), (4, text), (2, text), (9, None)], "doc_id bigint, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, 26, None), (4, 26, 2), (4, 26, 2), (2, 26, 2), (9, 0, 9)], key=str)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    for query in (queries.diverging_sources, queries.similar_documents, queries.whitened_embeddings):
        assert query(spark, str(tmp_path)).collect() == []


def test_whitening(spark, tmp_path):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) / 8
    data[:, 7] = data[:, 3]  # one dimension repeats another
    vectors = [(i, row.tolist()) for i, row in enumerate(data)]
    odd = [(1000, None), (1001, [None] * 20), (1002, [float("nan")] + [0.0] * 19), (1003, []), (1004, [1.0]), (5, vectors[5][1]), (None, vectors[6][1])]
    spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(data * 64).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    want = (x - total / n) @ axes / np.sqrt(values)
    assert len(got) == 302 * 16 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    first = got.drop_duplicates(["vec_id", "component"]).dropna().sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(first["whitened"].to_numpy().reshape(-1, 16)), np.abs(want), atol=1e-8)
    assert np.allclose(first["explained"][:16], values / np.trace(np.cov(fit.T.astype(float), bias=True)))
    assert first["deviation"][first["component"] == 1].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_polynomial_and_repeated_roots(spark):
    rng = np.random.default_rng(8)
    a = rng.integers(-5, 6, size=(6, 6))
    matrix = (a @ a.T).tolist()
    assert np.allclose(whitening.characteristic_polynomial(spark, matrix), np.poly(np.array(matrix))[::-1], rtol=1e-6)
    # (x - 9)^2 (x - 4) x
    roots, shift = whitening.largest_roots([0, -324, 153, -22, 1], 4)
    assert np.allclose([r / 2**shift for r in roots], [9, 9, 4])


def test_equal_vectors_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id bigint, vector array<bigint>")).collect() == []

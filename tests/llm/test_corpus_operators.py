"""Corpus operators against brute force, libraries and exact round trips, on small hand-made rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmarket.llm import bpe, language, licenses, line_dedup, mixing, queries, simhash, token_files, top_k
from jobmarket.llm.exact_dedup import exact_dedup
from jobmarket.session import scratch_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SPACES = " \t\n\x0b\f\r"


def _made_up_texts() -> list[str | None]:
    """Invented texts: nulls, blanks, copies, near copies, shared lines, a very long one, other scripts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = say(120), say(60)
    near = base.split()
    near[60] = "changed"
    return [
        None, "", " \t\n", None, base, base, base.replace(" ", "\n", 3), " ".join(near), base + " ",
        "All rights reserved.\nUnder CC BY and the GNU General Public\nLicense", "All  RIGHTS reserved\nall rights reserved",
        f"{say(80)} {passage} {say(30)}", f"{say(20)}\n{passage}\n{say(90)}", f"{passage} {say(10)}",
        "x" * 3000, "don't  stop it's 1234 你好, été \U0001f600\r\n\tend ", "Une ligne longue\nUne ligne longue\nfin",
        "  une LIGNE longue\nother words here", "short\nshort", " ".join(say(50) for _ in range(300)), "the the the " * 40, "word",
    ]


@pytest.fixture(scope="module")
def texts():
    return _made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """The texts as a ``documents`` table, in several files."""
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{out}/documents.parquet")
    return out


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{out}/embeddings.parquet")
    return out


def test_exact_dedup(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(c for c in text or "" if c not in SPACES)].append((-len(text or ""), i))
    got = {r.doc_id: r for r in queries.duplicate_documents(spark, folder).collect()}
    assert len(got) == len(texts)
    for text, members in groups.items():
        for _, i in members:
            row, keep = got[i], min(members)[1]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(members), i == keep)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_dedup_keeps_one_of_repeated_rows_and_replaces_clashing_columns(spark):
    rows = [(1, "same", "a"), (1, "same", "a"), (None, "same", "b"), (None, None, "c"), (2, "other", "d")]
    got = exact_dedup(spark.createDataFrame(rows, "doc_id bigint, text string, kept string")).collect()
    assert sorted((r.text or "", r.doc_id) for r in got if r.kept) == [("", None), ("other", 2), ("same", 1)]


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_simhash_classes(spark, folder, texts):
    prints = [_fingerprint(t) for t in texts]
    classes = _smallest(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    for i, value in enumerate(prints):
        assert (got[i].fingerprint, got[i].component_id) == (f"{value:016x}", classes[i])


def test_close_fingerprints_reach_along_chains(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(140):  # chains: each new value is a few bits from an earlier one
        value = rng.choice(values)
        for bit in rng.sample(range(64), 3):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()
    place = {v: i for i, v in enumerate(signed)}
    found = {(place[r.a], place[r.b]) for r in links}
    joined = _smallest(len(values), lambda a, b: (a, b) in found)
    assert joined == _smallest(len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)


def test_byte_bpe_equals_tiktoken(spark, folder, texts):
    tokens = queries.byte_bpe_tokens()
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    got = {r.doc_id: r for r in queries.byte_bpe(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_files(spark, folder, texts):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row in sorted(queries.token_id_files(spark, folder).collect()):
        ids = [*model.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))


def _without_repeats(texts: dict[int, str | None]) -> dict[int, str]:
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[_key(line)].add(i)
    stays = lambda i, x: len(_key(x)) < 10 or min(holders[_key(x)]) == i
    return {i: "\n".join(x for x in (t or "").split("\n") if stays(i, x)) for i, t in texts.items()}


def test_line_index_is_reversible(spark, texts):
    table = dict(enumerate(texts))
    frame = lambda ids: spark.createDataFrame([(i, table[i]) for i in ids], "doc_id bigint, text string")
    index = line_dedup.build_index(frame(range(0, 12)))
    index = line_dedup.insert(index, frame(range(10, len(texts))))  # two documents are known already
    index = line_dedup.delete(index, frame([4, 9, 16]))
    left = [i for i in table if i not in (4, 9, 16)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(index, frame(left)).collect()}
    assert got == _without_repeats({i: table[i] for i in left})
    rebuilt = line_dedup.build_index(frame(left))
    assert sorted(map(tuple, index.counts.collect())) == sorted(map(tuple, rebuilt.counts.collect()))


def test_cuckoo_filter_overflows_to_none_and_forgets_deleted_keys():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(line_dedup.CAPACITY // 8)]
    full = line_dedup.update_filter(None, keys, [])
    assert line_dedup.update_filter(full, [], keys) == bytes(len(full))
    assert line_dedup.update_filter(None, [keys[0]] * 20, []) is None


@pytest.mark.parametrize("sent", [0, 1 << 20])
def test_line_filters_grow_in_number_and_let_single_lines_pass(spark, monkeypatch, sent):
    monkeypatch.setattr(line_dedup, "CAPACITY", 4)
    monkeypatch.setattr(line_dedup, "SENT", sent)
    # Made-up lines: "shared line n" in two documents each, "common line" in all, the others in one.
    table = {i: f"common line\nshared line {i // 2}\nonly in document {i}" for i in range(60)} | {60: None, 61: ""}
    frame = lambda ids: spark.createDataFrame([(i, table[i]) for i in ids], "doc_id bigint, text string")
    small = line_dedup.build_index(frame(range(6)))
    index = line_dedup.insert(small, frame(range(6, 62)))
    assert (small.shards, index.shards) == (1, 8)
    assert all(row.data for row in index.filters.collect())
    tested = line_dedup._tested_by_shard if sent == 0 else line_dedup._tested_in_place
    passed = tested(index, frame(table), "doc_id", "text")
    assert passed.count() == 120 and passed.join(index.counts.filter("documents = 1"), "key").count() == 0
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(index, frame(table)).collect()}
    assert got == _without_repeats(table)


def test_repeated_lines_counts_and_digests(spark, folder, texts):
    kept = _without_repeats(dict(enumerate(texts)))
    for row in queries.repeated_lines(spark, folder).collect():
        lines = (texts[row.doc_id] or "").count("\n") + 1
        assert row.n_lines == lines and row.kept_sha256 == hashlib.sha256(kept[row.doc_id].encode()).hexdigest()
        assert lines - row.n_dropped == (kept[row.doc_id].count("\n") + 1 if row.n_dropped < lines else 0)


def test_license_phrases(spark, folder, texts):
    got = {r.doc_id: r for r in queries.license_marks(spark, folder).collect()}
    assert (got[9].n_base, got[9].first_word, got[9].last_word, got[9].base_labels) == (3, 0, 9, "cc-by,gpl,reserved")
    assert (got[10].n_base, got[10].first_word, got[10].last_word) == (2, 0, 3)
    assert all(r.n_base == 0 and r.first_word is None and r.labels == "" for i, r in got.items() if i not in (9, 10))


def test_license_notice_needs_most_of_its_words(spark):
    notice = licenses.NOTICES["bsd"][0]
    words = notice.split()
    rows = [(1, "Filler words. " * 40 + notice), (2, " ".join(words[:-3])), (3, " ".join(words[: len(words) // 2])), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    order = licenses.word_order(docs, set(words))
    found = {r.doc_id: r.f for r in docs.select("doc_id", licenses.scan(F.col("text"), order, spark, {}, {"bsd": [notice]}).alias("f")).collect()}
    assert {i: max((n.share for n in f.notices), default=0) >= 0.8 for i, f in found.items()} == {1: True, 2: True, 3: False, 4: False}


def test_license_paragraphs_of_any_length_equal_trying_all_blocks(spark):
    rng = random.Random(9)
    common = [f"w{i}" for i in range(30)]
    # Made-up paragraphs of 8 and 150 words.
    paragraphs = {"short": [" ".join(f"s{i}" for i in range(8))], "long": [" ".join([f"t{i}" for i in range(120)] + common)]}
    rows = [(0, paragraphs["long"][0]), (1, None), (2, "")]
    for i in range(3, 80):
        words = rng.choices(common, k=rng.randint(0, 300))
        for text in (paragraphs["short"][0], paragraphs["long"][0]):
            part = [w for w in text.split() if rng.random() < rng.choice([0.7, 0.85, 1])]
            at = rng.randint(0, len(words))
            words[at:at] = part * rng.randint(0, 2)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    order = licenses.word_order(docs, {w for t in sum(paragraphs.values(), []) for w in t.split()})
    expected = set()
    for i, text in rows:
        words = (text or "").split()
        for label, (paragraph,) in paragraphs.items():
            wanted, step = set(paragraph.split()), len(paragraph.split())
            for start in range(0, len(words), step):
                share = len(wanted & set(words[start : start + 2 * step])) / len(wanted)
                if share >= licenses.CONTAINMENT:
                    expected.add((i, label, start, round(share, 9)))
    found = docs.select("doc_id", licenses.scan(F.col("text"), order, spark, {}, paragraphs).alias("f")).collect()
    assert {(r.doc_id, n.label, n.start, round(n.share, 9)) for r in found for n in r.f.notices} == expected
    assert (0, "long", 0, 1.0) in expected and len({e[0] for e in expected}) > 20


def test_top_k_spreads_blocks_of_one_length(spark):
    vectors = spark.range(400, numPartitions=4).select(
        F.col("id").alias("vec_id"), F.array(F.col("id"), F.col("id") % 7, F.lit(1).cast("long")).alias("vector")
    )
    pairs = top_k._block_pairs(vectors.filter("vec_id % 100 = 0"), vectors)
    assert pairs.select(F.spark_partition_id()).distinct().count() >= 4


def test_top_k_with_ties_odd_vectors_and_other_lengths(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(40)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)]  # ties
    rows += [(400, None), (401, [None] * 40), (402, [float("nan")] * 40), (500, [1.0, 2.0]), (501, [1.0, -2.0]), (600, [])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    valid = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and x == x for x in v)}
    expected = []
    for q in (i for i in valid if i % 100 == 0):
        scores = [(-sum(map(int.__mul__, valid[q], v)), i) for i, v in valid.items() if i != q and len(v) == len(valid[q])]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, str(tmp_path)).collect())) == sorted(expected)


def test_mixture_meets_its_targets(spark):
    rows = [(i, "big" if i % 3 else "small", None if i % 11 == 0 else "xy"[i % 2]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string")
    goal = {"source": {"big": 0.5, "small": 0.5}}
    got = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(10), ["doc_id"], goal, {"lang": 1.0}).toPandas()
    mass = got.groupby("source").probability.sum() / got.probability.sum()
    assert mass.to_dict() == pytest.approx({"big": 0.5, "small": 0.5}, abs=1e-4)
    assert got.probability.max() == pytest.approx(1) and abs(got.sampled.sum() - got.probability.sum()) < 120


def test_mixture_balances_every_small_source(spark):
    # One source with a third of the tokens and 1,200 sources with less than a thousandth each.
    rows = [(i, "hot" if i < 1200 else f"s{i % 1200}") for i in range(3600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string")

    def shares(goal):
        got = mixing.mix(docs, {"source": F.col("source")}, F.lit(10), ["doc_id"], goal).toPandas()
        return got.groupby("source").probability.sum() / got.probability.sum()

    hot, small = 1200**mixing.POWER, 2**mixing.POWER
    assert shares(None)["hot"] == pytest.approx(hot / (hot + 1200 * small), abs=1e-6)
    named = shares({"source": {"hot": 0.5, "s3": 0.3, "s4": 0.2}})
    assert named[named > 0].to_dict() == pytest.approx({"hot": 0.5, "s3": 0.3, "s4": 0.2}, abs=1e-6)


def _say(rng, n):
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=7)) for _ in range(n))


def test_language_spans(spark):
    rng = random.Random(2)
    # Two made-up languages with letters of their own, and one in another script.
    make = {"aa": "abcdefg", "bb": "fghijkl", "gr": "αβγδε"}
    say = lambda lang, n: " ".join("".join(rng.choices(make[lang], k=6)) for _ in range(n))
    rows = [(i, say(lang, 30), lang) for i, lang in enumerate(list(make) * 20)]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = [say("aa", 9), f"{say('bb', 12)} {say('aa', 20)}", say("gr", 3), "123 !?", None, ""]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
    got = {r.doc_id: r.f for r in docs.select("doc_id", language.identify(F.col("text"), model, spark).alias("f")).collect()}
    assert [got[i].language for i in range(6)] == ["aa", "aa", "gr", "und", "und", "und"]
    assert [s.language for s in got[1].spans] == ["bb", "aa"] and 0.5 < got[1].score < 0.7
    assert asked[1][got[1].spans[1].start : got[1].spans[1].stop] == asked[1][84:]


def test_decoding_equals_trying_every_labelling():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 3, (12, 3)).astype(np.float32)
    labels = language.decode(scores, np.array([5, 0, 7]), 2.0)
    value = lambda part, path: sum(part[i, p] for i, p in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in ((0, 5), (5, 12)):
        best = max(value(scores[a:b], path) for path in np.ndindex(*[3] * (b - a)))
        assert value(scores[a:b], labels[a:b].tolist()) == pytest.approx(best, abs=1e-4)


def test_token_files_keep_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, None), (3, "c")], "doc_id bigint, text string")
    path = scratch_path(spark, "files")
    path = path if path.startswith("file:") else f"file://{path}"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        manifest = token_files.write_token_files(docs, path, file.read(), 2, 49_408)
    rows = token_files.read_token_files(manifest, path).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 3), (3, 1), (3, 2)]


def test_token_files_of_letters_that_normalizing_splits(spark):
    """Texts made up for the test: a split-off mark joins the stop after it, and word ends are counted right."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    model = Tokenizer.from_str(text)
    texts = ["İ,", "İstanbul שׁ. שׁ, a", "it's IT'S 12a.,", "", " \n ", "a\tb　c \x1c", "ΟΔΟΣ. ﬁn"]
    found, ends = token_files._encoder(text)(pa.array(texts))
    want = [model.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in np.split(found, ends[:-1])] == want

"""The corpus pipeline on small hand-made rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    # Made-up sentences in two languages.
    english = "the quick brown fox jumps over the lazy dog and then it sleeps in the warm sun number"
    french = "le vieux chat noir dort sous la table pendant que la pluie tombe sur le jardin vert et"
    rows = [(i, f"{english if i % 2 else french} {i} {'abcdefghij'[i % 10] * 5} {i * 7919}", "en" if i % 2 else "fr", "web", i)
            for i in range(40)]
    rows += [(100, rows[3][1], "en", "web", None), (101, None, None, None, None), (102, "12 34", "en", "web", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    columns = docs.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        docs = docs.checkpoint()
        left[name] = {r.doc_id for r in docs.collect()}
    assert left["language"] == {*range(40), 100}
    assert left["exact_copies"] == set(range(40))
    assert left["near_copies"] <= left["exact_copies"] and left["mixture"] <= left["near_copies"]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} == left["mixture"]
    assert result.filter("not round_trip").count() == 0


def test_columns_named_like_the_operators_own_stay(spark, tmp_path):
    # Made-up sentences; the extra columns bear names that the operators use themselves.
    names = ["found", "kept", "keep_id", "group_size", "text_sha256", "tokens", "probability", "sampled", "mix_source", "document"]
    rows = [(i, f"{'abcdefghij'[i % 10] * 6} the brown fox number {i * 7919} sleeps in the sun", "en", "web", *[f"own {i}"] * len(names))
            for i in range(12)]
    columns = ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, {columns}")
    schema = docs.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.names == schema.names and [f.dataType for f in docs.schema] == [f.dataType for f in schema]
        left = docs.collect()
        assert left and all(r[n] == f"own {r.doc_id}" for r in left for n in names)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_tokenizing_takes_one_python_worker_for_each_task(spark, tmp_path, capsys):
    docs = spark.createDataFrame([(1, "one text", "en", "web")], "doc_id bigint, text string, lang string, source string")
    tokens = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    tokens.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [(r.doc_id, r.round_trip) for r in tokens.collect()] == [(1, True)]

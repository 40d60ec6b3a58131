"""The corpus operators over the tables of one folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import bpe, language, licenses, line_dedup, mixing, simhash, token_files, top_k, whitening
from jobmarket.llm.divergence import source_divergence
from jobmarket.llm.exact_dedup import exact_dedup
from jobmarket.llm.ngram_join import similar_texts
from jobmarket.session import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_tokens(tokenizers: str | None = None) -> list[bytes]:
    """The tokens of the many-language byte-level vocabulary, by id."""
    return bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))


def byte_bpe(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    tokens = byte_bpe_tokens(tokenizers)
    encoded = read(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), tokens, spark).alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), tokens, spark).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and read every document's place and checksum back."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizers), encoding="utf-8") as file:
        model = file.read()
    target = scratch_path(spark, "token-files")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    manifest = token_files.write_token_files(
        read(spark, folder, "documents"), target, model, end_id=2, vocabulary=49_408
    )
    return token_files.read_token_files(manifest, target).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of copies."""
    return exact_dedup(read(spark, folder, "documents"), carry=["doc_id"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model, spark).alias("found")
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"),
             F.col("found.spans").alias("spans"))


def license_marks(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document, with their labels."""
    docs = read(spark, folder, "documents")
    phrases = licenses.BASE_PHRASES | licenses.NAMED_LICENSES
    words = {w for t in [*phrases, *sum(licenses.NOTICES.values(), [])] for w in t.split()}
    order = licenses.word_order(docs, words)
    found = docs.select("doc_id", licenses.scan(F.col("text"), order, spark, phrases, licenses.NOTICES).alias("found"))
    labels = F.create_map(*(F.lit(x) for item in phrases.items() for x in item))
    places = F.col("found.phrases")
    base = F.filter(places, lambda p: p["phrase"].isin(list(licenses.BASE_PHRASES)))

    def joined(values):
        return F.array_join(F.array_sort(F.array_distinct(values)), ",")

    def label(p):
        return labels[p["phrase"]]

    notices = F.col("found.notices")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
        joined(F.transform(base, label)).alias("base_labels"),
        joined(F.concat(F.transform(places, label), F.transform(notices, lambda n: n["label"]))).alias("labels"),
        F.when(F.size(places) > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.transform(notices, lambda n: n["share"])), F.lit(0.0))).alias("score"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds, as counts and a digest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(line_dedup.build_index(docs), docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding, over all embeddings."""
    vectors = (
        read(spark, folder, "embeddings")
        .filter("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    )
    return top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word 5-grams and class of near copies of every document."""
    return similar_texts(read(spark, folder, "documents"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and the terms typical of each."""
    return source_divergence(read(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in the coordinates of its 16 strongest components, each of variance one."""
    vectors = (
        read(spark, folder, "embeddings")
        .filter("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector"))
    )
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("bigint"))


def mixture(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with probabilities that even out sources and languages and hold the topics' shares."""
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic(F.col("text"))}
    return mixing.mix(docs, margins, words_in(F.col("text")), key=["doc_id"], powers={"topic": 1.0})


def balanced_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document, and whether it is in the sample."""
    mixed = mixture(spark, read(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", F.col("mix_topic").alias("topic"), "tokens", "probability", "sampled")


def words_in(text):
    """Words of a text as blanks and line breaks separate them, for weighing documents."""
    return F.regexp_count(text, F.lit(r"\S+"))

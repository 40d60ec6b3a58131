"""Prepare a training corpus: identify languages, remove copies, mix sources, tokenize.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and returns the
documents it keeps, with their columns; the last returns token ids.  ``run`` applies them
to the ``documents`` table of a folder and writes the result of each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import bpe, language, queries, simhash
from jobmarket.llm.exact_dedup import exact_dedup
from jobmarket.session import scratch_path, written

#: A document stays if one language holds at least this share of its letters.
LANGUAGE_SHARE = 0.5


def _carried(docs: DataFrame, *read: str) -> DataFrame:
    """Each document whole, as ``document``, beside the columns that an operator reads.

    Operators add columns of their own; packed up like this, no column of the document can clash with them.
    """
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), *read)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language; ``lang`` becomes the language found.

    Learns from the documents that carry a language.  If none does, nothing can be told
    apart and every document stays as it is.  Documents with a null or empty text go;
    repeated rows are judged alike.  All other columns stay, whatever their names.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    found = _carried(docs, "text").withColumn("found", language.identify(F.col("text"), model, spark))
    kept = found.filter((F.col("found.language") != language.UNDETERMINED) & (F.col("found.score") >= LANGUAGE_SHARE))
    return kept.select(
        *(F.col("found.language" if c == "lang" else f"document.`{c}`").alias(c) for c in docs.columns)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of texts that differ in white space only.

    The longest original stays, then the smallest id, and one of fully repeated rows.  A null
    text equals an empty one.  All columns stay, whatever their names.
    """
    decided = exact_dedup(_carried(docs, "doc_id", "text"), carry=["document"])
    return decided.filter("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in every group of near copies.

    Texts without words are near copies of each other, a null text among them.  Rows that
    repeat an id stay or go together.  All columns stay, whatever their names.
    """
    classes = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a sample in which no source or language outweighs the others as before.

    A null source or language is a value of its own.  Repeated rows stay or go together.
    All columns stay, whatever their names.
    """
    mixed = queries.mixture(spark, _carried(docs, "doc_id", "text", "source", "lang"))
    return mixed.filter("sampled").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as unsigned 32-bit integers, with their count.

    ``round_trip`` says whether the ids decode to the document's text.  Of the documents'
    columns, the id, source and language stay.  A null or empty text has no tokens.
    """
    tokens = queries.byte_bpe_tokens()
    encoded = docs.select("doc_id", "source", "lang", "text", bpe.encode(F.col("text"), tokens, spark).alias("ids"))
    # In one job with the decoding, every task would hold two Python workers and their tables at once.
    encoded = written(encoded, "encoded")
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), tokens, spark))
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.select(
        "doc_id", "source", "lang", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), same.alias("round_trip")
    )


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Features of descriptions, worked out once for each distinct text and kept.

Most postings stay open for several runs, and some advertisements are published again and
again, so the text rules see only what no earlier run held.  Texts are told apart by their
SHA-256 digest.  What a run holds is stored by run: taking it in again replaces its part, and
the order of runs doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.rules import WORKPLACE_IF_NULL
from jobmarket.operators.jobs import clean_raw, enrich
from jobmarket.plans.incremental import RUN_KEY_FORMAT
from jobmarket.plans.storage import overwrite_partitions, read_parquet_or_empty
from jobmarket.schemas import JOBS_COLUMNS, JOBS_SCHEMA, RAW_SCHEMA

FEATURES = ["skills", "workplace_type", "years_experience"]
_DIGEST = T.StructField("text_sha256", T.StringType())
FEATURES_SCHEMA = T.StructType([_DIGEST, *(JOBS_SCHEMA[c] for c in FEATURES)])
SEEN_SCHEMA = T.StructType(
    [_DIGEST, RAW_SCHEMA["job_id"], RAW_SCHEMA["collected_date"], T.StructField("rows", T.LongType()), T.StructField("run_key", T.StringType())]
)


def _digested(raw: DataFrame) -> DataFrame:
    return clean_raw(raw).withColumn("text_sha256", F.sha2("description", 256))


def take_in(raw: DataFrame, store: str) -> None:
    """Add the runs of ``raw`` to the store; features are worked out for texts that it lacks."""
    spark, store = raw.sparkSession, store.rstrip("/")
    texts = _digested(raw.select("job_id", "description", "collected_date"))
    known = read_parquet_or_empty(spark, f"{store}/features", FEATURES_SCHEMA).select("text_sha256")
    new = (
        texts.where("description is not null").select("text_sha256", "description")
        .join(known, "text_sha256", "left_anti").dropDuplicates(["text_sha256"])
    )
    enrich(new).select("text_sha256", *FEATURES).write.mode("append").parquet(f"{store}/features")
    # Rows without a description stand for their run, so that one left without any is replaced too.
    seen = texts.groupBy("text_sha256", "job_id", "collected_date").agg(F.count(F.lit(1)).alias("rows"))
    overwrite_partitions(seen.withColumn("run_key", F.date_format("collected_date", RUN_KEY_FORMAT)), f"{store}/seen", ["run_key"])


def stored_features(spark: SparkSession, store: str) -> DataFrame:
    """One row for each text; a text that a repeated job stored twice counts once."""
    return read_parquet_or_empty(spark, f"{store.rstrip('/')}/features", FEATURES_SCHEMA).dropDuplicates(["text_sha256"])


def description_features(spark: SparkSession, store: str) -> DataFrame:
    """Every stored text with its features, its postings and rows, and when it was first seen."""
    seen = read_parquet_or_empty(spark, f"{store.rstrip('/')}/seen", SEEN_SCHEMA).where("text_sha256 is not null")
    figures = seen.groupBy("text_sha256").agg(
        F.count_distinct("job_id").alias("postings"), F.sum("rows").alias("raw_rows"), F.min("collected_date").alias("first_seen")
    )
    return stored_features(spark, store).join(figures, "text_sha256").select("text_sha256", *FEATURES, "postings", "raw_rows", "first_seen")


def jobs_from_features(raw: DataFrame, store: str) -> DataFrame:
    """The jobs table of rows whose texts the store holds, without working any features out."""
    rows = _digested(raw).join(stored_features(raw.sparkSession, store), "text_sha256", "left")
    given = {
        "experience_required": F.col("experience"),
        "skills": F.coalesce("skills", F.array().cast("array<string>")),
        "workplace_type": F.coalesce("workplace_type", F.lit(WORKPLACE_IF_NULL)),
    }
    return rows.select(*(given.get(c, F.col(c)).alias(c) for c in JOBS_COLUMNS))

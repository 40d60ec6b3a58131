"""The history of postings in compact form: every version once, with the runs it was valid for.

The store keeps closed versions by the addition that closed them, and the versions still
open in one of two slots.  An addition takes any number of runs in one pass, compares them
with the open versions only and writes the other slot; its ledger entry, written last,
makes its runs count.  A stop before that leaves the store as it was, and the runs can be
added again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.operators.history import COMPARED_COLUMNS, digest
from jobmarket.operators.jobs import clean_raw
from jobmarket.plans.storage import read_parquet_or_empty
from jobmarket.schemas import RAW_SCHEMA
from jobmarket.session import written

_KEY = T.StructField("run_key", T.StringType())
LEDGER_SCHEMA = T.StructType([T.StructField("run", T.TimestampNTZType()), T.StructField("slot", T.IntegerType())])
VERSIONS_SCHEMA = T.StructType(
    [RAW_SCHEMA[c] for c in ["job_id", *COMPARED_COLUMNS]]
    + [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
       T.StructField("runs", T.LongType())]
)


def add_run(rows: DataFrame, run: datetime, store: str) -> None:
    """Add the raw rows of one run, also of one without rows, as ``add_runs`` does."""
    _add(rows.withColumn("collected_date", F.lit(run.isoformat()).cast("timestamp_ntz")), [run], store)


def add_runs(rows: DataFrame, store: str) -> None:
    """Add raw rows to the history, each to the run of its ``collected_date``; runs that it holds change nothing.

    Runs are added in time order: an earlier run that the history lacks is a ``ValueError``.
    """
    found = rows.select("collected_date").where("collected_date is not null").distinct()
    _add(rows, [row.collected_date for row in found.collect()], store)


def _add(rows: DataFrame, runs: list[datetime], store: str) -> None:
    spark, store = rows.sparkSession, store.rstrip("/")
    ledger = read_parquet_or_empty(spark, f"{store}/ledger", LEDGER_SCHEMA).collect()  # one row for each run
    last = max(ledger, key=lambda entry: entry.run, default=None)
    new = sorted({*runs} - {entry.run for entry in ledger})
    if not new:
        return
    if last and new[0] < last.run:
        raise ValueError(f"run {new[0]} is older than the last run of the history, {last.run}")
    slot = last.slot if last else 1

    # Runs are numbered from 1; the open versions end at 0, the last run of the history.
    places = spark.createDataFrame([(run, i + 1) for i, run in enumerate(new)], "collected_date timestamp_ntz, place int")
    landed = clean_raw(rows).where("job_id is not null").join(F.broadcast(places), "collected_date").select(
        "job_id", *COMPARED_COLUMNS, F.col("collected_date").alias("valid_from"), F.lit(1).cast("long").alias("runs"), "place"
    )
    stored = read_parquet_or_empty(spark, f"{store}/open-{slot}", VERSIONS_SCHEMA)
    seen = stored.drop("valid_to").withColumn("place", F.lit(0)).unionByName(landed).withColumn("content", digest(COMPARED_COLUMNS))
    in_order = Window.partitionBy("job_id").orderBy("place")
    before = seen.withColumns({
        "place_before": F.lag("place").over(in_order), "content_before": F.lag("content").over(in_order),
        "latest": F.max("place").over(Window.partitionBy("job_id")),
    })
    # A copy within a run has the place of the row before it.
    goes_on = (F.col("place") == F.col("place_before")) | (
        (F.col("place") == F.col("place_before") + 1) & (F.col("content") == F.col("content_before"))
    )
    starts = before.where(~F.coalesce(goes_on, F.lit(False)))
    ended = starts.withColumn("end", F.coalesce(F.lead("place_before").over(in_order), "latest"))
    following = spark.createDataFrame(list(enumerate(new)), "end int, valid_to timestamp_ntz")
    versions = written(
        ended.join(F.broadcast(following), "end", "left").withColumn("runs", F.col("runs") + F.col("end") - F.col("place"))
        .select(VERSIONS_SCHEMA.fieldNames()),
        "versions",
    )
    key = f"run_key={new[-1]:%Y%m%dT%H%M%S%f}"
    versions.where("valid_to is not null").write.mode("overwrite").parquet(f"{store}/closed/{key}")
    versions.where("valid_to is null").write.mode("overwrite").parquet(f"{store}/open-{1 - slot}")
    entries = spark.createDataFrame([(run, 1 - slot) for run in new], LEDGER_SCHEMA)
    entries.coalesce(1).write.mode("overwrite").parquet(f"{store}/ledger/{key}")


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every posting; ``valid_to`` is NULL for those in the latest run."""
    store = store.rstrip("/")
    ledger = read_parquet_or_empty(spark, f"{store}/ledger", T.StructType([*LEDGER_SCHEMA.fields, _KEY]))
    last = ledger.orderBy(F.desc("run")).first()
    if last is None:
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    closed = read_parquet_or_empty(spark, f"{store}/closed", T.StructType([*VERSIONS_SCHEMA.fields, _KEY]))
    closed = closed.join(F.broadcast(ledger.select("run_key").distinct()), "run_key", "left_semi")  # finished additions
    return closed.select(VERSIONS_SCHEMA.fieldNames()).unionByName(
        spark.read.schema(VERSIONS_SCHEMA).parquet(f"{store}/open-{last.slot}")
    )

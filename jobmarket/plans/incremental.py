"""Incremental upkeep of stored tables, run by run.

``update_jobs`` keeps a jobs table partitioned by run.  The ledger records each run's
row count and a digest of its rows, so a run that lands again is redone only when it
changed.  Runs are processed and recorded in order of time, in steps of about a million
rows: after a stop, the next call goes on with the first run that was not recorded.

``merge_current`` keeps one row per job id in its latest collected version.
The table is split into hash buckets of the job id; an update rewrites only the
buckets its job ids fall in, so the cost follows the batch, not the table.  The
number of buckets is fixed when the table is first written and stored with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.rules import SKILL_DICTIONARY
from jobmarket.operators.history import EXACT_JSON, latest_versions
from jobmarket.operators.jobs import jobs_table
from jobmarket.plans.storage import delete_own, overwrite_partitions, path_exists, read_parquet_or_empty
from jobmarket.schemas import JOBS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from jobmarket.session import scratch_path

#: A step of an update takes in runs until they hold so many rows: steps grow with the rows, not with the runs.
ROWS_AT_ONCE = 1_000_000
RUN_KEY_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"
LEDGER_SCHEMA = T.StructType([
    T.StructField("collected_date", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
    T.StructField("digest", T.DecimalType(38, 0)),
    T.StructField("run_key", T.StringType()),
])
LAYOUT_SCHEMA = T.StructType([T.StructField("buckets", T.IntegerType())])
STORED_JOBS_SCHEMA = T.StructType(
    [*JOBS_SCHEMA.fields, T.StructField("collected_date", T.TimestampNTZType()), T.StructField("run_key", T.StringType())]
)


def run_key(column: str = "collected_date") -> F.Column:
    return F.date_format(column, RUN_KEY_FORMAT)


def _steps(raw: DataFrame, runs: list[Row]) -> Iterator[tuple[list[Row], DataFrame]]:
    """``runs`` in order of time, as many at once as ``ROWS_AT_ONCE`` allows, with their rows.

    For more than one step the rows come from a copy partitioned by step, so ``raw`` is read once.
    """
    spark, steps, held = raw.sparkSession, [], ROWS_AT_ONCE
    for run in sorted(runs, key=lambda r: r.collected_date):
        if held >= ROWS_AT_ONCE:
            steps.append([])
            held = 0
        steps[-1].append(run)
        held += run.rows
    places = [(run.collected_date, number) for number, step in enumerate(steps) for run in step]
    rows = raw.join(F.broadcast(spark.createDataFrame(places, "collected_date timestamp_ntz, step int")), "collected_date")
    if len(steps) > 1:
        path, schema = scratch_path(spark, "steps"), rows.schema
        overwrite_partitions(rows, path, ["step"])
        rows = spark.read.schema(schema).parquet(path)
    for number, step in enumerate(steps):
        yield step, rows.where(F.col("step") == number).select(raw.columns)


def run_digests(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """For each collection time, the number of its rows and a digest of them that ignores their order.

    With ``by``, other columns of ``raw``, for each of their values too; digests add up.
    """
    content = F.xxhash64(F.to_json(F.struct(*sorted(set(raw.columns) - set(by))), EXACT_JSON))
    return raw.groupBy(*by, "collected_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(content.cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")
    )


def update_jobs(raw_batch: DataFrame, store: str, reprocess: bool = False, dictionary=SKILL_DICTIONARY) -> None:
    """Transform the batch's new and changed runs (all its runs with ``reprocess``) into ``store``."""
    spark = raw_batch.sparkSession
    store = store.rstrip("/")
    ledger_path = f"{store}/ledger"
    runs = run_digests(raw_batch)
    if not reprocess:
        recorded = read_parquet_or_empty(spark, ledger_path, LEDGER_SCHEMA)
        runs = runs.join(recorded, ["collected_date", "rows", "digest"], "left_anti")
    found = runs.where("collected_date is not null").collect()  # one row for each run
    if not found:
        return
    for step, rows in _steps(raw_batch, found):
        jobs = jobs_table(rows, dictionary, extra=("collected_date",)).withColumn("run_key", run_key())
        overwrite_partitions(jobs, f"{store}/jobs", ["run_key"])
        entries = spark.createDataFrame([(run.collected_date, run.rows, run.digest, None) for run in step], LEDGER_SCHEMA)
        overwrite_partitions(entries.withColumn("run_key", run_key()), ledger_path, ["run_key"])


def read_jobs_store(spark, store: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{store.rstrip('/')}/jobs", STORED_JOBS_SCHEMA).drop("run_key")


def processed_runs(spark, store: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{store.rstrip('/')}/ledger", LEDGER_SCHEMA).select("collected_date")


CURRENT_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def merge_current(raw_batch: DataFrame, store: str, buckets: int = 64) -> None:
    """Upsert the batch into the current table: the latest collected version of each job id wins.

    An older run never replaces a newer version, and merging the same run twice
    changes nothing, because the merge keeps the maximum ``collected_date`` per
    job id over the stored and incoming rows.  ``buckets`` counts for a new table only.
    """
    spark = raw_batch.sparkSession
    store = store.rstrip("/")
    current_path, layout_path = f"{store}/current", f"{store}/layout"
    if path_exists(spark, layout_path):
        buckets = spark.read.schema(LAYOUT_SCHEMA).parquet(layout_path).first().buckets
    else:
        spark.createDataFrame([(buckets,)], LAYOUT_SCHEMA).write.parquet(layout_path)
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(buckets)).cast("int")
    incoming = latest_versions(raw_batch.select(*RAW_COLUMNS)).withColumn("bucket", bucket)
    if path_exists(spark, current_path):
        stored = spark.read.schema(CURRENT_SCHEMA).parquet(current_path)
        touched = stored.join(incoming.select("bucket").distinct(), "bucket", "left_semi")
        merged = latest_versions(touched.select(*RAW_COLUMNS).unionByName(incoming.select(*RAW_COLUMNS)))
        merged = merged.withColumn("bucket", bucket)
        staging = f"{store}/.merge-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(staging)
        overwrite_partitions(spark.read.schema(CURRENT_SCHEMA).parquet(staging), current_path, ["bucket"])
        delete_own(spark, staging)
    else:
        overwrite_partitions(incoming, current_path, ["bucket"])


def read_current(spark, store: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{store.rstrip('/')}/current", CURRENT_SCHEMA).select(*RAW_COLUMNS)

"""Continuous collection: result pages read as a stream become raw-zone rows and live skill counts.

Which pages of a term are accepted can change when a late page lands (a late
page at a lower offset can stop a term earlier or fill a gap), so rows derived
from a run cannot simply be appended.  Each micro-batch therefore:

1. stores its pages in a landed-pages table partitioned by run and batch id (a
   replayed batch overwrites its own partitions, so nothing is counted twice);
2. takes the runs the batch touched and recomputes, from every landed page of
   those runs (reading only their partitions), their raw-zone rows, replacing
   those runs' partitions;
3. recomputes those runs' per-skill counts the same way.

The work per micro-batch is bounded by the runs it touches, not by everything
landed so far.  A run whose pages straggle in over days is recomputed each time
one lands, which is what makes the late page decide where its term stops.

The stream's checkpoint records which batches are done, so a restart resumes
with the next batch.  Once every page has landed, the raw zone equals the batch
collector's output whatever the arrival order, and the skill counts equal the
skill counts of those rows, each collected posting counted once per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.operators.jobs import with_skills
from jobmarket.plans.collect import RAW_ZONE_SCHEMA, collected_postings, completed_runs
from jobmarket.plans.storage import overwrite_partitions, read_runs, replace_runs, stored_runs
from jobmarket.schemas import PAGES_SCHEMA

SKILL_RUN_SCHEMA = T.StructType(
    [T.StructField("skill", T.StringType()), T.StructField("count", T.LongType()), T.StructField("run_id", T.LongType())]
)
LANDED_SCHEMA = T.StructType([*PAGES_SCHEMA.fields, T.StructField("batch", T.LongType())])


def _paths(out: str) -> dict[str, str]:
    out = out.rstrip("/")
    return {
        "landed": f"{out}/landed_pages",
        "raw_zone": f"{out}/raw_zone",
        "skills": f"{out}/skill_counts_by_run",
        "checkpoint": f"{out}/_checkpoint",
    }


def _refresh(spark: SparkSession, touched: list[int], runs: DataFrame, out: str) -> None:
    """Recompute the raw-zone rows and skill counts of the given runs from all their landed pages."""
    p = _paths(out)
    in_touched = F.col("run_id").isin(touched)
    run_pages = spark.read.schema(LANDED_SCHEMA).parquet(p["landed"]).where(in_touched).drop("batch")
    ids = spark.createDataFrame([(i,) for i in touched], "run_id long")
    finished = completed_runs(runs).join(ids, "run_id", "left_semi")
    replace_runs(collected_postings(run_pages, runs), p["raw_zone"], ids, finished)

    rows = read_runs(spark, p["raw_zone"], RAW_ZONE_SCHEMA).where(in_touched)
    per_run = (
        with_skills(rows.select("run_id", "description"))
        .select("run_id", F.explode_outer("skills").alias("skill"))
        .where(F.col("skill").isNotNull())
        .groupBy("run_id", "skill")
        .count()
    )
    replace_runs(per_run, p["skills"], ids)


def _newly_completed(spark: SparkSession, runs: DataFrame, out: str) -> list[int]:
    """Completed runs that have landed pages and were not looked at since they completed."""
    p = _paths(out)
    waiting = stored_runs(spark, p["landed"]).join(completed_runs(runs), "run_id", "left_semi")
    waiting = waiting.join(stored_runs(spark, p["raw_zone"]), "run_id", "left_anti")
    return [r.run_id for r in waiting.collect()]


def process_batch(batch: DataFrame, batch_id: int, runs: DataFrame, out: str) -> None:
    """Land one micro-batch of pages; refresh the runs it touched and those completed since."""
    spark = batch.sparkSession
    landed_now = batch.select(*PAGES_SCHEMA.fieldNames()).withColumn("batch", F.lit(batch_id).cast("long"))
    overwrite_partitions(landed_now, _paths(out)["landed"], ["run_id", "batch"])
    # One number for each run; as literals they prune the run-partitioned stores.
    touched = {r.run_id for r in landed_now.select("run_id").distinct().collect()}
    touched.update(_newly_completed(spark, runs, out))
    if touched:
        _refresh(spark, sorted(touched), runs, out)


def start_collector(
    pages_stream: DataFrame, runs: DataFrame | Callable[[], DataFrame], out: str, trigger: dict | None = None
):
    """Start the continuous collector on a streaming frame of landed pages; returns the query.

    ``runs`` is the run ledger.  Give a function that reads it, so that each batch sees runs
    that completed meanwhile; a frame keeps the files it was made from.  Runs that completed
    after their last page are refreshed at the start and with the next batch.
    """
    p = _paths(out)
    spark = pages_stream.sparkSession
    ledger = runs if callable(runs) else lambda: runs
    waiting = _newly_completed(spark, ledger(), out)
    if waiting:
        _refresh(spark, sorted(waiting), ledger(), out)
    writer = (
        pages_stream.writeStream.foreachBatch(lambda df, i: process_batch(df, i, ledger(), out))
        .option("checkpointLocation", p["checkpoint"])
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_pages_stream(
    spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Landed page files in ``folder`` as a stream, oldest files first, with the declared schema.

    ``files_per_batch`` bounds a micro-batch; by default a batch takes every file
    that has landed since the last one.  Each micro-batch recomputes the runs it
    touches, so batches that follow landing order (few runs each) are cheapest.
    """
    reader = spark.readStream.schema(PAGES_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def streamed_raw_zone(spark: SparkSession, out: str) -> DataFrame:
    return read_runs(spark, _paths(out)["raw_zone"], RAW_ZONE_SCHEMA).drop("run_id")


def streamed_skill_counts(spark: SparkSession, out: str) -> DataFrame:
    """Live skill demand: per-run counts summed over runs."""
    per_run = read_runs(spark, _paths(out)["skills"], SKILL_RUN_SCHEMA)
    return per_run.groupBy("skill").agg(F.sum("count").cast("long").alias("count"))

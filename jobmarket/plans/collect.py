"""Collect: landed result pages of completed runs -> raw-zone posting rows.

Pages are accepted by the paging rules, their hits flattened, and each run
keeps the first hit of every job id in arrival order (term rank, page offset,
position).  The raw zone is stored partitioned by ``run_id`` and written with
dynamic partition overwrite, so writing a run again replaces it and a rerun
after a stop leaves every run written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.operators.dedup import first_hits
from jobmarket.plans.storage import read_runs, replace_runs
from jobmarket.schemas import PAGES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from jobmarket.sources.pages import flatten_postings, quarantine_bad_pages

RAW_ZONE_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("run_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(
    [f for f in PAGES_SCHEMA.fields if f.name != "search_term"] + [T.StructField("reason", T.StringType())]
)


def stamp_collected(df: DataFrame, at) -> DataFrame:
    """Give every row one collection time (a ``datetime``, kept to the second, without time zone)."""
    return df.withColumn("collected_date", F.lit(at.replace(microsecond=0)).cast("timestamp_ntz"))


def completed_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "completed").select("run_id", "collected_at")


def collected_postings(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw-zone rows (15 columns plus ``run_id``) of the completed runs, not yet written."""
    done = completed_runs(runs)
    own_pages = pages.join(done.select("run_id"), "run_id", "left_semi")
    kept = first_hits(flatten_postings(own_pages))
    return kept.join(done, "run_id").select(
        *[F.col("collected_at").alias("collected_date") if c == "collected_date" else F.col(c) for c in RAW_COLUMNS],
        "run_id",
    )


def collect_postings(
    pages: DataFrame,
    runs: DataFrame,
    raw_zone: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Write the raw zone (and the quarantined pages, with their bodies) and return the raw rows.

    Both stores are partitioned by ``run_id``; each write replaces the runs that
    ``pages`` holds pages of, also where such a run now has no rows.
    """
    spark = pages.sparkSession
    held = pages.select("run_id").distinct()
    if quarantine is not None:
        replace_runs(quarantine_bad_pages(pages, keep_body=True), quarantine, held)
    replace_runs(collected_postings(pages, runs), raw_zone, held)
    return read_raw_zone(spark, raw_zone)


def read_raw_zone(spark, raw_zone: str) -> DataFrame:
    """The stored raw zone as the 15 raw columns."""
    return read_runs(spark, raw_zone, RAW_ZONE_SCHEMA).select(*RAW_COLUMNS)

"""Publish: put the raw zone, the processed datasets and the CSV exports under one storage root.

Layout: ``raw/raw_jobs.csv/``, ``processed/<name>.parquet/``, ``exports/<name>.csv``.
The root is any URI Spark can write (``file:``, ``hdfs:``, ``s3a:``, ``abfss:``).
Datasets that grow with the postings are folders of part files, also the CSV ones, so
executors write them and many tasks read them back.

``publish`` replaces every dataset in place; publishing twice leaves one copy.
``publish_release`` writes all of them to a folder of their own under ``releases/`` and then
replaces the file ``current``, which names the release that readers see.  A publish that
stops before that leaves the former release as it was, and what it wrote is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.plans.report import write_quality_report
from jobmarket.plans.storage import read_text, replace_file, run_all, write_text
from jobmarket.plans.transform import EXPORT_TABLES, PROCESSED_TABLES, csv_exporter, export_path, parquet_writer, processed_path, table_order
from jobmarket.sources.csv import read_csv, scan_raw, write_raw


def raw_path(root: str) -> str:
    return f"{root.rstrip('/')}/raw/raw_jobs.csv"


def dataset_writers(raw: DataFrame, tables: dict[str, DataFrame], root: str) -> list[Callable[[], object]]:
    """A task for each dataset that replaces it under ``root``; an error if one is missing."""
    missing = [n for n in EXPORT_TABLES if tables.get(n) is None]
    if raw is None or missing:
        raise ValueError(f"cannot publish, datasets missing: {['raw_jobs'] if raw is None else []}{missing}")
    processed = [parquet_writer(tables[n], processed_path(root, n), table_order(n)) for n in PROCESSED_TABLES]
    return [lambda: write_raw(raw, raw_path(root), single_file=False), *processed, *(csv_exporter(tables, root, n) for n in EXPORT_TABLES)]


def publish(raw: DataFrame, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish every zone under ``root``; returns the manifest (zone, name, row_count) read back."""
    run_all(dataset_writers(raw, tables, root))
    spark = raw.sparkSession

    def counted(zone: str, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(zone).alias("zone"), F.lit(name).alias("name"), "row_count"
        )

    parts = [counted("raw", "raw_jobs", scan_raw(spark, raw_path(root)))]
    parts += [counted("processed", n, spark.read.parquet(processed_path(root, n))) for n in PROCESSED_TABLES]
    for name in EXPORT_TABLES:
        schema = tables[name].drop("skills").schema if name == "jobs" else tables[name].schema
        parts.append(counted("exports", name, read_csv(spark, export_path(root, name), schema)))
    return reduce(DataFrame.unionByName, parts)


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the release that readers see now, None before the first.

    Read all datasets of one report from the folder that one call returns: it never changes.
    """
    name = read_text(spark, f"{root.rstrip('/')}/current")
    return name and f"{root.rstrip('/')}/releases/{name}"


def new_release(root: str) -> str:
    """A new, unused folder for a release."""
    return f"{root.rstrip('/')}/releases/{uuid.uuid4().hex}"


def publish_release(raw: DataFrame, tables: dict[str, DataFrame], root: str) -> str:
    """Publish a release as a whole and return its folder, which also holds its manifest and quality report."""
    spark, root = raw.sparkSession, root.rstrip("/")
    release = new_release(root)
    manifest = publish(raw, tables, release)
    write_quality_report(tables["jobs"], f"{release}/quality", checks=tables.get("quality_checks"))
    manifest.coalesce(1).write.parquet(f"{release}/manifest.parquet")  # counts every dataset as it can be read
    write_text(spark, f"{release}/name", release.rsplit("/", 1)[1])
    replace_file(spark, f"{release}/name", f"{root}/current")
    return release


def release_manifest(spark: SparkSession, release: str) -> DataFrame:
    """What a release holds: ``zone``, ``name`` and ``row_count`` of each dataset."""
    return spark.read.parquet(f"{release}/manifest.parquet")

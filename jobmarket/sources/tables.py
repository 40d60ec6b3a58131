"""Parquet scans of the input tables, cast to the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.schemas import PAGES_SCHEMA, RAW_SCHEMA, RUNS_SCHEMA, TERMS_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet dataset ``<root>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(root, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types (a no-op when they agree)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_jobs(spark: SparkSession, root: str) -> DataFrame:
    return conform(scan_table(spark, root, "raw_jobs"), RAW_SCHEMA)


def search_pages(spark: SparkSession, root: str) -> DataFrame:
    return conform(scan_table(spark, root, "search_pages"), PAGES_SCHEMA)


def preview_pages(spark: SparkSession, root: str) -> DataFrame:
    return conform(scan_table(spark, root, "preview_pages"), PAGES_SCHEMA)


def collection_runs(spark: SparkSession, root: str) -> DataFrame:
    return conform(scan_table(spark, root, "collection_runs"), RUNS_SCHEMA)


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return conform(scan_table(spark, root, "search_terms"), TERMS_SCHEMA)


def skill_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "skill_taxonomy").select("concept", "phrase")


def sightings(spark: SparkSession, root: str) -> DataFrame:
    """(job_id, collected_date) of the raw zone and of the sightings kept from earlier runs."""
    columns = T.StructType([RAW_SCHEMA["job_id"], RAW_SCHEMA["collected_date"]])
    return conform(scan_table(spark, root, "raw_jobs"), columns).unionAll(
        conform(scan_table(spark, root, "earlier_sightings"), columns)
    )

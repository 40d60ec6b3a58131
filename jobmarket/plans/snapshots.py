"""The dashboard exports of every run as CSV, side by side, with a manifest read back from the files.

Layout: ``exports/<name>/run_key=<run>/``, a folder of CSV files with a header each.
All runs are exported in one pass for each name.  Exporting a run again replaces that
run's folders only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.operators.jobs import jobs_table
from jobmarket.plans.incremental import run_key
from jobmarket.plans.storage import run_all
from jobmarket.plans.transform import EXPORT_TABLES, JOB_LEVEL_TABLES, derive_tables
from jobmarket.session import written
from jobmarket.sources.csv import read_csv, write_csv_partitions


def export_snapshots(raw: DataFrame, root: str) -> DataFrame:
    """Export every run of ``raw``; returns (collected_date, name, row_count, total) for each run and export.

    ``total`` adds up the ``count`` column of the exports that have one.
    """
    spark, root = raw.sparkSession, root.rstrip("/")
    rows = jobs_table(raw.where("collected_date is not null"), extra=("collected_date",))
    jobs = written(rows.withColumn("run_key", run_key()), "snapshots")
    known = written(jobs.select("collected_date", "run_key").distinct().coalesce(1), "snapshots")
    tables = derive_tables(jobs.drop("collected_date"), by=("run_key",))
    tables["jobs"] = tables["jobs"].drop("skills")

    def export(name: str):
        table = tables[name].hint("rebalance", "run_key") if name in JOB_LEVEL_TABLES else tables[name]
        return lambda: write_csv_partitions(table, f"{root}/exports/{name}", "run_key", known)

    run_all(export(name) for name in EXPORT_TABLES)

    def manifest(name: str) -> DataFrame:
        schema = tables[name].drop("run_key").schema
        counted = "count" in schema.fieldNames()
        keyed = T.StructType([*schema.fields, T.StructField("run_key", T.StringType())])
        figures = read_csv(spark, f"{root}/exports/{name}", keyed).groupBy("run_key").agg(
            F.count(F.lit(1)).alias("row_count"), (F.sum("count") if counted else F.lit(None)).cast("long").alias("total")
        )
        return known.join(figures, "run_key", "left").select(
            "collected_date", F.lit(name).alias("name"), F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"),
            F.coalesce("total", F.lit(0 if counted else None).cast("long")).alias("total"),
        )

    return reduce(DataFrame.unionByName, (manifest(name) for name in EXPORT_TABLES))

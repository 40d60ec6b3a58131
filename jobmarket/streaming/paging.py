"""The paging report kept up to date while result pages stream in.

Each micro-batch stores the paging facts of its pages, without their bodies, by run and
batch, then replaces the report of the runs it touched, worked out from all their pages.
Late and repeated pages therefore count as if everything had landed at once, and a batch
that is replayed after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.plans.storage import overwrite_partitions, read_parquet_or_empty
from jobmarket.sources.pages import outline_report, page_outline

REPORT_SCHEMA = (
    "term_rank int, search_term string, pages_landed bigint, pages_accepted bigint, hits_accepted bigint, "
    "stop_reason string, run_id bigint"
)
REPORT_COLUMNS = [
    "run_id", "term_rank", "search_term", "pages_landed", "pages_accepted", "hits_accepted", "stop_reason",
]


def report_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store one micro-batch of pages and refresh the report of its runs."""
    spark, landed = batch.sparkSession, f"{out.rstrip('/')}/outlines"
    outline = page_outline(batch)
    overwrite_partitions(outline.withColumn("batch", F.lit(batch_id).cast("long")), landed, ["run_id", "batch"])
    # One number for each run; as literals they prune the store.
    touched = [r.run_id for r in batch.select("run_id").distinct().collect()]
    if touched:
        stored = spark.read.schema(outline.schema.add("batch", "long")).parquet(landed)
        report = outline_report(stored.where(F.col("run_id").isin(touched)).drop("batch"))
        overwrite_partitions(report, f"{out.rstrip('/')}/report", ["run_id"])


def start_paging_report(pages_stream: DataFrame, out: str, trigger: dict | None = None):
    """Start the report on a stream of landed pages; returns the streaming query."""
    writer = pages_stream.writeStream.foreachBatch(lambda df, i: report_batch(df, i, out))
    writer = writer.option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_paging_report(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType.fromDDL(REPORT_SCHEMA)
    return read_parquet_or_empty(spark, f"{out.rstrip('/')}/report", schema).select(*REPORT_COLUMNS)

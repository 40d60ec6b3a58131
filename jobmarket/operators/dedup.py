"""Keep-first deduplication in an explicit arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["term_rank", "page_offset", "pos"]


def dedup_first(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep the first row of each ``keys`` group in ``order_by`` order.

    NULL keys form one group, like any other value.  ``order_by`` must be a total
    order within a group for the result to be repeatable; it is carried from the
    source, never taken from partition order.  Spark plans ``row_number() == 1``
    with a partial group limit before the shuffle, so a hot key ships at most one
    row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_hits(hits: DataFrame) -> DataFrame:
    """Per (run_id, job_id), the first hit in arrival order: term rank, page offset, position."""
    return dedup_first(hits, ["run_id", "job_id"], ARRIVAL_ORDER)

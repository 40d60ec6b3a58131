"""Stored summaries that answer questions over many runs without reading postings again.

* ``employers-by-month``: frequent employers of every month, as sketches that can be united;
* ``employers-by-region``: the employers of every region and run, as sketches that can be
  united and intersected;
* ``filter-index``: how many postings share each combination of the dashboard's filter values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.operators.jobs import clean_raw
from jobmarket.operators.segments import SEGMENT_DIMENSIONS, segment
from jobmarket.plans.incremental import RUN_KEY_FORMAT
from jobmarket.plans.storage import overwrite_partitions

#: Employers that a monthly sketch follows; counts are off by less than 0.05 % of the rows.
FOLLOWED = 4096
#: Share of a span's rows from which an employer is reported, between the 0.8 % and 1 % that are promised.
FREQUENT = 0.009
#: Sketches of regions keep two to the power of this many employers: a standard error of about 0.6 %.
REGION_BITS = 15


def store_months(raw: DataFrame, store: str) -> None:
    """Summarise the months of ``raw``, replacing those that the store has."""
    rows = clean_raw(raw.select("employer", "collected_date")).select("employer", F.trunc("collected_date", "MM").alias("month"))
    months = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k_accumulate(employer, {FOLLOWED})").alias("employers")
    )
    overwrite_partitions(months, f"{store.rstrip('/')}/employers-by-month", ["month"])


def frequent_employers(spark: SparkSession, store: str) -> DataFrame:
    """Employers with about 1 % or more of the rows, for every span between two stored months."""
    months = spark.read.parquet(f"{store.rstrip('/')}/employers-by-month").withColumn("month", F.col("month").cast("date"))
    ends = months.select("month")
    spans = ends.select(F.col("month").alias("first_month")).join(ends.select(F.col("month").alias("last_month")), F.expr("first_month <= last_month"))
    united = (
        spans.join(months, F.expr("month between first_month and last_month")).groupBy("first_month", "last_month")
        .agg(F.sum("rows").alias("span_rows"), F.expr(f"approx_top_k_combine(employers, {FOLLOWED})").alias("employers"))
    )
    most = int(1 / FREQUENT) + 2  # more can't be frequent, the missing name included
    return (
        united.select("first_month", "last_month", "span_rows", F.expr(f"inline(approx_top_k_estimate(employers, {most}))"))
        .where(F.col("item").isNotNull() & (F.col("count") >= FREQUENT * F.col("span_rows")))
        .select("first_month", "last_month", F.col("item").alias("employer"), F.col("count").alias("count_est"), "span_rows")
    )


def store_regions(raw: DataFrame, store: str) -> None:
    """Add the runs of ``raw`` to the employers of the regions; a run that is there already is replaced."""
    rows = clean_raw(raw.select("employer", "region", "collected_date")).where("employer is not null")
    sketches = rows.groupBy("region", F.date_format("collected_date", RUN_KEY_FORMAT).alias("run_key")).agg(
        F.expr(f"theta_sketch_agg(employer, {REGION_BITS})").alias("employers")
    )
    overwrite_partitions(sketches, f"{store.rstrip('/')}/employers-by-region", ["run_key"])


def shared_employers(spark: SparkSession, store: str) -> DataFrame:
    """For every two regions, about how many employers hire in either and in both."""
    stored = spark.read.parquet(f"{store.rstrip('/')}/employers-by-region")
    regions = stored.groupBy("region").agg(F.expr(f"theta_union_agg(employers, {REGION_BITS})").alias("employers"))
    regions = regions.withColumn("order", F.coalesce(F.concat(F.lit("1"), "region"), F.lit("0")))  # a missing region comes first
    a, b = (regions.select(*(F.col(c).alias(f"{c}_{side}") for c in regions.columns)) for side in "ab")
    return a.join(b, F.expr("order_a < order_b")).select(
        "region_a", "region_b",
        F.expr(f"theta_sketch_estimate(theta_union(employers_a, employers_b, {REGION_BITS}))").cast("double").alias("either_est"),
        F.expr("theta_sketch_estimate(theta_intersection(employers_a, employers_b))").cast("double").alias("both_est"),
    )


def store_filter_index(jobs: DataFrame, store: str) -> None:
    """Count the postings of every combination of filter values that occurs."""
    jobs.groupBy(*SEGMENT_DIMENSIONS, "skills").agg(F.count(F.lit(1)).alias("postings")).write.mode("overwrite").parquet(f"{store.rstrip('/')}/filter-index")


def read_filter_index(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store.rstrip('/')}/filter-index")


def count_postings(index: DataFrame, skills: list[str] | None = None, **filters) -> int:
    """How many postings pass the given filters, as in ``segment``, and have all of ``skills``."""
    chosen = segment(index, **filters)
    for skill in skills or []:
        chosen = chosen.where(F.array_contains("skills", skill))
    return chosen.agg(F.sum("postings")).first()[0] or 0


def filter_options(index: DataFrame) -> DataFrame:
    """Postings for every two values of different filters that some posting has together."""
    single = [F.struct(F.lit(i).alias("place"), F.lit(c).alias("filter"), F.col(c).cast("string").alias("value")) for i, c in enumerate(SEGMENT_DIMENSIONS)]
    skills = F.transform("skills", lambda s: F.struct(F.lit(len(SEGMENT_DIMENSIONS)).alias("place"), F.lit("skill").alias("filter"), s.alias("value")))
    values = index.select("postings", F.concat(F.array(*single), skills).alias("values"))
    return (
        values.select("postings", "values", F.explode("values").alias("a")).select("postings", "a", F.explode("values").alias("b"))
        .where("a.place < b.place")
        .groupBy(F.col("a.filter").alias("filter_a"), F.col("a.value").alias("value_a"), F.col("b.filter").alias("filter_b"), F.col("b.value").alias("value_b"))
        .agg(F.sum("postings").alias("postings"))
    )

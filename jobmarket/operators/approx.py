"""Estimated figures for very large inputs: HyperLogLog distinct counts and
approximate percentiles, each a mergeable partial aggregate.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``) with
2^14 buckets, about 0.8% relative standard error, so the 5% error budget of
these reports is over six standard errors.  A sketch is a compact binary value;
its partial aggregates merge across tasks without shipping the values
themselves.  Keys of several columns are sketched as their JSON text, which
keeps a NULL field distinct from any value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.counts import job_skill_rows
from jobmarket.operators.jobs import filter_computed

LG_BUCKETS = 14  # log2 of the number of HLL buckets
PERCENTILE_ACCURACY = 10000  # rank error at most n / accuracy


def distinct_estimate(key: Column) -> Column:
    """Estimated number of distinct non-NULL values of ``key`` (a double; 0 for none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, LG_BUCKETS)), F.lit(0)).cast("double")


def as_value(*cols: str) -> Column:
    """A non-NULL text key for a tuple of columns, so that NULL fields count as a value."""
    return F.to_json(F.struct(*cols))


def approx_run_summary(jobs: DataFrame) -> DataFrame:
    """Exact row totals with sketched distinct counts, in one pass; NULL keys count as a value."""
    rows = job_skill_rows(jobs, "region", "municipality", "employer")
    return rows.agg(
        F.count_if("first").cast("long").alias("total_jobs"),
        F.count("skill").cast("long").alias("total_job_skill_rows"),
        distinct_estimate(F.col("skill")).alias("unique_skills_est"),
        distinct_estimate(as_value("region", "municipality")).alias("locations_est"),
        distinct_estimate(as_value("employer")).alias("employers_est"),
    )


def approx_employers_by_region(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("region").agg(
        F.count(F.lit(1)).alias("postings"),
        distinct_estimate(F.col("employer")).alias("employers_est"),
    )


def approx_years_median_by_region(jobs: DataFrame) -> DataFrame:
    return (
        filter_computed(jobs, F.col("years_experience").isNotNull())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("stated"),
            F.percentile_approx("years_experience", 0.5, PERCENTILE_ACCURACY).cast("int").alias("median_years"),
        )
    )

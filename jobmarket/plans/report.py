"""Quality report as tables: check sizes, bounded samples, top lists and full distributions.

The report asserts nothing; it is written for a person to read next to the
published data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobmarket.operators import counts as C
from jobmarket.operators import quality as Q
from jobmarket.operators.jobs import job_skills
from jobmarket.plans.storage import run_all


def quality_report_tables(jobs: DataFrame, k: int = 20, checks: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables of the report; ``checks`` are the sizes of the checks where they are known."""
    links = job_skills(jobs)
    return {
        "checks": Q.quality_report(jobs) if checks is None else checks,
        "sample_missing_location": Q.sample_rows(Q.missing_location(jobs), 20),
        "sample_remote_or_hybrid": Q.sample_rows(Q.remote_or_hybrid(jobs), 30),
        "sample_high_experience": Q.sample_rows(Q.high_experience(jobs), 30),
        "top_skills": C.top_skills(C.skill_counts(links), k),
        "top_locations": C.top_locations(jobs.groupBy("region", "municipality").count(), k),
        "top_employers": C.top_employers(jobs.groupBy("employer").count(), k),
        "workplace_type_counts": C.workplace_type_counts(jobs),
        "experience_counts": C.experience_counts(jobs),
        "years_experience_counts": C.years_experience_counts(jobs),
    }


def write_quality_report(jobs: DataFrame, root: str, k: int = 20, checks: DataFrame | None = None) -> DataFrame:
    """Write every report table under ``root/<name>.parquet``; returns the check sizes read back."""
    spark = jobs.sparkSession

    def writer(name: str, df: DataFrame):
        return lambda: df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}.parquet")

    run_all(writer(name, df) for name, df in quality_report_tables(jobs, k, checks).items())
    return spark.read.parquet(f"{root.rstrip('/')}/checks.parquet")

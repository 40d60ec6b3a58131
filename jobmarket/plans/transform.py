"""Transform: raw postings -> the jobs table, the link table, six count tables and the summary.

``jobs`` is computed once, written, and read back; every other table is derived
from the stored copy, so the regexes run once per raw row and the remaining
actions start from a columnar scan instead of the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobmarket.functions.rules import SKILL_DICTIONARY
from jobmarket.operators import counts as C
from jobmarket.operators.jobs import job_skills, jobs_table
from jobmarket.operators.quality import check_sizes
from jobmarket.plans.storage import run_all
from jobmarket.sources.csv import export_csv

PROCESSED_TABLES = (
    "jobs",
    "job_skills",
    "skill_counts",
    "location_counts",
    "workplace_type_counts",
    "employer_counts",
    "experience_counts",
    "years_experience_counts",
)
EXPORT_TABLES = PROCESSED_TABLES + ("run_summary",)
#: Tables that grow with the postings: exported as folders of part files, which many tasks write and read.
JOB_LEVEL_TABLES = ("jobs", "job_skills")

# Row order of each stored and exported count table: highest count first, ties by key.
TABLE_KEYS = {
    "skill_counts": ["skill"],
    "location_counts": ["region", "municipality"],
    "workplace_type_counts": ["workplace_type"],
    "employer_counts": ["employer"],
    "experience_counts": ["experience_required"],
}


def table_order(name: str) -> list | None:
    """Sort order of a stored table, or None for tables kept in any order."""
    if name == "years_experience_counts":
        return [F.col("years_experience").asc_nulls_first()]
    if name in TABLE_KEYS:
        return [F.col("count").desc(), *[F.col(k).asc_nulls_first() for k in TABLE_KEYS[name]]]
    return None


def derive_tables(jobs: DataFrame, by: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """All tables of a transform, as lazy frames over a (stored) jobs table.

    With ``by``, columns of ``jobs``, every table has them too and holds what it would for each of their values.
    """
    links = job_skills(jobs, by)
    return {
        "jobs": jobs,
        "job_skills": links,
        "skill_counts": C.skill_counts(links, by),
        "location_counts": C.location_counts(jobs, by),
        "workplace_type_counts": C.workplace_type_counts(jobs, by),
        "employer_counts": C.employer_counts(jobs, by),
        "experience_counts": C.experience_counts(jobs, by),
        "years_experience_counts": C.years_experience_counts(jobs, by),
        "run_summary": C.run_summary(jobs, by),
    }


def processed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/processed/{name}.parquet"


def export_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/exports/{name}.csv"


def csv_exporter(tables: dict[str, DataFrame], root: str, name: str):
    """A task that writes one CSV export: a named file, or for job-level tables a folder of that name."""
    df = tables[name].drop("skills") if name == "jobs" else tables[name]
    single = name not in JOB_LEVEL_TABLES
    return lambda: export_csv(df, export_path(root, name), single_file=single, order=table_order(name))


def write_exports(tables: dict[str, DataFrame], root: str) -> None:
    """Write the nine CSV exports: the processed tables (jobs without skills) and the summary."""
    run_all(csv_exporter(tables, root, name) for name in EXPORT_TABLES)


def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the eight processed Parquet datasets (replacing the last run) and return them read back."""
    spark = tables["jobs"].sparkSession
    run_all(parquet_writer(tables[name], processed_path(root, name), table_order(name)) for name in PROCESSED_TABLES)
    return {name: spark.read.parquet(processed_path(root, name)) for name in PROCESSED_TABLES}


def parquet_writer(df: DataFrame, path: str, order):
    """A task that replaces the dataset at ``path``, stored in ``order``."""
    out = df if order is None else df.orderBy(*order)
    return lambda: out.write.mode("overwrite").parquet(path)


def transform_postings(raw: DataFrame, root: str, dictionary=SKILL_DICTIONARY, exports: bool = True) -> dict[str, DataFrame]:
    """Run the whole transform into ``root`` and return every table, read back from storage.

    The sizes of the quality checks are taken while ``jobs`` is written, and returned as ``quality_checks``.
    """
    spark = raw.sparkSession
    jobs_path = processed_path(root, "jobs")
    seen = Observation()
    jobs_table(raw, dictionary).observe(seen, *check_sizes()).write.mode("overwrite").parquet(jobs_path)
    stored = derive_tables(spark.read.parquet(jobs_path))
    run_all(
        parquet_writer(stored[name], processed_path(root, name), table_order(name))
        for name in PROCESSED_TABLES
        if name != "jobs"
    )
    tables = {name: spark.read.parquet(processed_path(root, name)) for name in PROCESSED_TABLES}
    tables["run_summary"] = C.run_summary(tables["jobs"])
    tables["quality_checks"] = spark.createDataFrame(list(seen.get.items()), "check_name string, row_count bigint")
    if exports:
        write_exports(tables, root)
    return tables

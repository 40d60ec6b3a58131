"""Count tables, the run summary, rankings and top-k lists.

Every count is a ``groupBy().count()``: Spark aggregates partially on the map
side, so a hot key (one employer, one municipality) reaches the shuffle as one
row per input partition.  NULL is a group of its own everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_COLUMNS = [
    "total_jobs",
    "total_job_skill_rows",
    "total_unique_skills",
    "total_locations",
    "total_employers",
]


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def rank_by_count(counts: DataFrame, keys: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Highest count first, ties by the keys ascending (NULL first, text by code point), within the columns ``by``."""
    return counts.orderBy(*by, F.col("count").desc(), *[_asc(k) for k in keys])


def count_by(df: DataFrame, keys: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per distinct key combination, ranked by count; a table of its own for each value of ``by``."""
    return rank_by_count(df.groupBy(*by, *keys).count(), keys, by)


def skill_counts(job_skills: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return count_by(job_skills, ["skill"], by)


def location_counts(jobs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return count_by(jobs, ["region", "municipality"], by)


def workplace_type_counts(jobs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return count_by(jobs, ["workplace_type"], by)


def employer_counts(jobs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return count_by(jobs, ["employer"], by)


def experience_counts(jobs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return count_by(jobs, ["experience_required"], by)


def search_term_counts(jobs: DataFrame) -> DataFrame:
    return count_by(jobs, ["search_term"])


def workplace_by_region(jobs: DataFrame) -> DataFrame:
    return count_by(jobs, ["region", "workplace_type"])


def order_by_key(counts: DataFrame, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Order a count table by its key ascending, NULL first, within the columns ``by``."""
    return counts.orderBy(*by, _asc(key))


def years_experience_counts(jobs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per stated number of years, ordered by years ascending with NULL first."""
    return order_by_key(jobs.groupBy(*by, "years_experience").count(), "years_experience", by)


def job_skill_rows(jobs: DataFrame, *keep: str) -> DataFrame:
    """One row per (job row, skill), and one row with a NULL skill for a job row without skills.

    ``first`` marks exactly one row per job row, so job-level and job-skill-level
    counts come out of the same pass over the jobs rows.
    """
    return jobs.select(*keep, F.posexplode_outer("skills").alias("_pos", "skill")).withColumn(
        "first", F.coalesce(F.col("_pos") == 0, F.lit(True))
    ).drop("_pos")


def run_summary(jobs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row: jobs, job-skill rows, distinct skills, distinct locations, distinct employers.

    One pass over the jobs rows.  Distinct counts wrap their keys in a struct so
    that NULL keys count as a value.  Empty input gives five zeros.  With ``by``, one row
    for each of its values.
    """
    rows = job_skill_rows(jobs, *by, "region", "municipality", "employer")
    return rows.groupBy(*by).agg(
        F.count_if("first").alias("total_jobs"),
        F.count("skill").alias("total_job_skill_rows"),
        F.count_distinct("skill").alias("total_unique_skills"),
        F.count_distinct(F.struct("region", "municipality")).alias("total_locations"),
        F.count_distinct(F.struct("employer")).alias("total_employers"),
    ).select(*by, *[F.col(c).cast("long").alias(c) for c in SUMMARY_COLUMNS])


pipeline_summary = run_summary


def total_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.agg(F.count(F.lit(1)).alias("total_jobs"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` (a total order), with their 1-based place.

    ``orderBy().limit()`` runs as a per-partition top-k and a merge of k rows per
    partition; the place is numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns).orderBy(rank_col)


def top_counts(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Top ``k`` of a count table: count descending, then keys ascending, NULL first."""
    return top_k(counts, [F.col("count").desc(), *[_asc(c) for c in keys]], k)


def top_skills(skill_counts_df: DataFrame, k: int = 20) -> DataFrame:
    return top_counts(skill_counts_df, ["skill"], k)


def top_locations(location_counts_df: DataFrame, k: int = 20) -> DataFrame:
    return top_counts(location_counts_df, ["region", "municipality"], k)


def top_employers(employer_counts_df: DataFrame, k: int = 20) -> DataFrame:
    return top_counts(employer_counts_df, ["employer"], k)


def top_per_group(counts: DataFrame, group: list[str], keys: list[str], k: int) -> DataFrame:
    """Within each group, the ``k`` rows with the highest count, ties by keys ascending.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each input partition sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col("count").desc(), *[_asc(c) for c in keys])
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*group, "rank", *keys, "count")


def top_employers_by_region(jobs: DataFrame, k: int = 5) -> DataFrame:
    pairs = jobs.groupBy("region", "employer").count()
    return top_per_group(pairs, ["region"], ["employer"], k).orderBy(_asc("region"), "rank")


def employer_skills(job_skill_rows: DataFrame) -> DataFrame:
    """Postings per (employer, skill); input is job_skills rows carrying ``employer``."""
    return count_by(job_skill_rows, ["employer", "skill"])


def _share_of_group(jobs: DataFrame, group: str, total_name: str, count_name: str) -> DataFrame:
    """Per (group, skill): job rows with the skill and all job rows of the group, from one pass.

    Over ``job_skill_rows`` each job row is ``first`` on exactly one row, so the
    group's job total is the sum of ``first`` counts over its (group, skill)
    aggregates; a window over those aggregates (at most one per skill label and
    group, plus one for jobs without skills) adds it without a second scan.
    """
    per_skill = (
        job_skill_rows(jobs, group)
        .groupBy(group, "skill")
        .agg(F.count_if("first").alias("_first"), F.count("skill").alias(count_name))
    )
    total = F.sum("_first").over(Window.partitionBy(group))
    return (
        per_skill.withColumn(total_name, total.cast("long"))
        .where(F.col("skill").isNotNull())
        .select(group, "skill", F.col(count_name).cast("long").alias(count_name), total_name)
    )


def region_skill_share(jobs: DataFrame) -> DataFrame:
    """Per (region, skill): postings with the skill, all postings of the region, and their ratio."""
    shares = _share_of_group(jobs, "region", "region_postings", "postings")
    return shares.select(
        "region", "skill", "postings", "region_postings",
        (F.col("postings") / F.col("region_postings")).cast("double").alias("share"),
    )


def skill_trend_by_collection(jobs_with_date: DataFrame) -> DataFrame:
    """Per (collected_date, skill): postings with the skill and all postings of that run."""
    return _share_of_group(jobs_with_date, "collected_date", "run_postings", "count").select(
        "collected_date", "skill", "count", "run_postings"
    )


def vacancies_by_region(raw: DataFrame) -> DataFrame:
    """Per region: postings, postings stating a vacancy count, and the vacancies they state.

    Postings are raw rows (a posting counted once per run that saw it); a NULL
    region is a group of its own and an empty region counts as NULL.
    """
    region = F.nullif(F.col("region"), F.lit("")).alias("region")
    return (
        raw.groupBy(region)
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count("number_of_vacancies").alias("stating_postings"),
            F.coalesce(F.sum("number_of_vacancies"), F.lit(0)).cast("long").alias("vacancies"),
        )
        .orderBy(F.col("vacancies").desc(), F.col("region").asc_nulls_first())
    )


def skills_by_search_term(jobs: DataFrame) -> DataFrame:
    """Postings per (search term, skill): which searches bring which skills.

    A posting counts under the term stored with it (the term that found it first).
    """
    rows = jobs.select("search_term", F.explode_outer("skills").alias("skill")).where(F.col("skill").isNotNull())
    return count_by(rows, ["search_term", "skill"])


def employment_terms_counts(raw: DataFrame) -> DataFrame:
    """Postings per (employment type, working hours) label pair; empty labels count as NULL."""
    pairs = raw.select(
        F.nullif(F.col("type"), F.lit("")).alias("type"), F.nullif(F.col("hours"), F.lit("")).alias("hours")
    )
    return count_by(pairs, ["type", "hours"])

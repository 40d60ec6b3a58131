"""Quality checks over the jobs table and the raw zone.

Checks are filters the Parquet scan can take as pushed filters when they run on
a stored jobs table.  Samples are bounded and repeatable: a total order over the
output columns, then a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.text import SPACE
from jobmarket.operators.jobs import clean_raw, filter_computed
from jobmarket.schemas import RAW_TEXT_COLUMNS

MISSING_LOCATION_COLUMNS = [
    "job_id", "job_title", "employer", "region", "municipality", "workplace_type", "experience_required",
]
REMOTE_OR_HYBRID_COLUMNS = [
    "job_id", "job_title", "employer", "municipality", "region", "workplace_type", "experience_required",
]
HIGH_EXPERIENCE_COLUMNS = ["job_id", "job_title", "employer", "years_experience"]
REMOTE_TYPES = ("remote", "hybrid")


def missing_location(jobs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Jobs that lack a region or municipality; ``by`` are further columns to keep, here and below."""
    return jobs.where(F.col("region").isNull() | F.col("municipality").isNull()).select(*MISSING_LOCATION_COLUMNS, *by)


def _keep(jobs: DataFrame, condition: F.Column, computed: bool) -> DataFrame:
    return filter_computed(jobs, condition) if computed else jobs.where(condition)


def remote_or_hybrid(jobs: DataFrame, computed: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Jobs whose description mentions remote or hybrid work.

    ``computed=True`` when ``jobs`` derives its features in the same plan (see
    ``filter_computed``); on a stored jobs table the filter reaches the scan.
    """
    cond = F.col("workplace_type").isin(*REMOTE_TYPES)
    return _keep(jobs, cond, computed).select(*REMOTE_OR_HYBRID_COLUMNS, *by)


def high_experience(jobs: DataFrame, min_years: int = 10, computed: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Jobs asking for ``min_years`` or more; NULL years never qualify (``computed`` as above)."""
    cond = F.col("years_experience") >= min_years
    return _keep(jobs, cond, computed).select(*HIGH_EXPERIENCE_COLUMNS, *by)


def sample_rows(df: DataFrame, n: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows ordered by every column in turn, ascending with NULL first; with ``by``, for each of its values."""
    order = [F.col(c).asc_nulls_first() for c in df.columns if c not in by]
    if not by:
        return df.orderBy(*order).limit(n)
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def region_sample(raw: DataFrame, n: int = 30) -> DataFrame:
    """``n`` postings of every region, or all if fewer, for a person to look at.

    Postings with the smallest SHA-256 digests of their ids are taken, so neither age nor the
    order of ids matters, and sampling the united samples of several runs gives the sample of
    all their rows.  Title, employer and date are those of the latest run.
    """
    rows = clean_raw(raw.select("region", "job_id", "job_title", "employer", "collected_date")).where("job_id is not null")
    # A posting that is sampled is among the first n of every subset that holds it, so tasks can leave out the rest.
    first = Window.partitionBy("region").orderBy(F.sha2("job_id", 256))
    few = rows.withColumn("rank", F.dense_rank().over(first)).where(F.col("rank") <= n)
    latest = F.max_by(F.struct("job_title", "employer", "collected_date"), "collected_date").alias("latest")
    return few.groupBy("region", "rank", "job_id").agg(latest).select("region", "rank", "job_id", "latest.*")


def check_sizes(min_years: int = 10) -> list[F.Column]:
    """Aggregates over jobs rows: how many there are, and how many each quality check flags."""
    return [
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(F.col("region").isNull() | F.col("municipality").isNull()).alias("missing_location"),
        F.count_if(F.col("workplace_type").isin(*REMOTE_TYPES)).alias("remote_or_hybrid"),
        F.count_if(F.coalesce(F.col("years_experience") >= min_years, F.lit(False))).alias("high_experience"),
    ]


def quality_report(jobs: DataFrame, min_years: int = 10) -> DataFrame:
    """Sizes of the checks, from a single pass over the jobs rows: (check_name, row_count)."""
    sizes = jobs.agg(*check_sizes(min_years))
    return sizes.unpivot([], sizes.columns, "check_name", "row_count").select(
        "check_name", F.col("row_count").cast("long").alias("row_count")
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column of the raw zone: row count, NULL values and empty strings, in one pass."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in raw.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        empty = F.count_if(F.col(c) == F.lit("")) if c in RAW_TEXT_COLUMNS else F.lit(0).cast("long")
        aggs.append(empty.alias(f"e__{c}"))
    wide = raw.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"), F.col(f"e__{c}").alias("empties"))
            for c in raw.columns
        ]
    )
    return wide.select("row_count", F.inline(per_column)).select(
        "column_name", F.col("row_count").cast("long").alias("row_count"),
        F.col("nulls").cast("long").alias("nulls"), F.col("empties").cast("long").alias("empties"),
    )


def strip_unicode(c: F.Column) -> F.Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{SPACE}+|{SPACE}+$", "")


def employer_name_variants(jobs: DataFrame) -> DataFrame:
    """Employer names that differ only by letter case or surrounding white space.

    The set of spellings per normal form is built with a partial aggregate, so
    a hot employer contributes its few distinct spellings, not its rows.
    """
    named = jobs.where(F.col("employer").isNotNull()).select(
        F.lower(strip_unicode(F.col("employer"))).alias("normal_name"), "employer"
    )
    return (
        named.groupBy("normal_name")
        .agg(F.array_sort(F.collect_set("employer")).alias("spellings"), F.count(F.lit(1)).alias("postings"))
        .where(F.size("spellings") >= 2)
    )


DEADLINE_COLUMNS = ["job_id", "collected_date", "employer", "publication_date", "application_deadline", "days_before"]


def deadline_before_publication(raw: DataFrame) -> DataFrame:
    """Quality check: raw rows whose application deadline lies before their publication date.

    ``days_before`` is the whole number of days the deadline precedes publication
    (0 when it is earlier on the same day).  Rows missing either date are not flagged.
    """
    return raw.where(F.col("application_deadline") < F.col("publication_date")).select(
        F.nullif(F.col("job_id"), F.lit("")).alias("job_id"),
        "collected_date",
        F.nullif(F.col("employer"), F.lit("")).alias("employer"),
        "publication_date",
        "application_deadline",
        F.datediff(F.to_date("publication_date"), F.to_date("application_deadline")).alias("days_before"),
    )

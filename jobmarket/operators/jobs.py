"""The jobs table: kept raw columns plus skills, workplace type and years of experience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.rules import SKILL_DICTIONARY, WORKPLACE_RULES
from jobmarket.functions.text import (
    classify_text,
    first_year_match,
    matched_number,
    normalize_text,
    tag_keywords,
    words_of,
)
from jobmarket.schemas import JOBS_COLUMNS, RAW_TEXT_COLUMNS


def clean_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with the empty string read as NULL in every text column; nothing else changes."""
    return raw.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in RAW_TEXT_COLUMNS else F.col(c) for c in raw.columns]
    )


def enrich(raw: DataFrame, dictionary=SKILL_DICTIONARY) -> DataFrame:
    """Raw rows (text cleaned) plus ``skills``, ``workplace_type`` and ``years_experience``.

    The description is lowercased and split into words once, into helper
    columns that the operators share, and the years match is kept in its own column so that its
    regexes run once per row; the title is never read.
    """
    vocabulary = [p for rules in (dictionary, WORKPLACE_RULES) for _, phrases in rules for p in phrases]
    cleaned = clean_raw(raw).withColumn("_text", normalize_text("description"))
    worded = cleaned.withColumn("_words", words_of("_text", vocabulary))
    featured = worded.withColumns(
        {
            "skills": tag_keywords("_text", dictionary, words=F.col("_words")),
            "workplace_type": classify_text("_text", words=F.col("_words")),
            "_years_match": first_year_match("_text"),
        }
    )
    return featured.withColumn("years_experience", matched_number(F.col("_years_match"))).drop(
        "_text", "_words", "_years_match"
    )


def with_skills(df: DataFrame, description: str = "description", dictionary=SKILL_DICTIONARY) -> DataFrame:
    """``df`` plus a ``skills`` column tagged from ``description``.

    The lowercased text and its word set are projected first, so the split runs
    once per row however many labels the dictionary has.
    """
    vocabulary = [p for _, phrases in dictionary for p in phrases]
    helpers = df.withColumn("_text", normalize_text(description)).withColumn("_words", words_of("_text", vocabulary))
    return helpers.withColumn("skills", tag_keywords("_text", dictionary, words=F.col("_words"))).drop("_text", "_words")


def jobs_table(raw: DataFrame, dictionary=SKILL_DICTIONARY, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw row (no deduplication) with the jobs columns, plus any ``extra`` raw columns."""
    return enrich(raw, dictionary).select(
        *[F.col("experience").alias("experience_required") if c == "experience_required" else F.col(c) for c in JOBS_COLUMNS],
        *extra,
    )


def job_skills(jobs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per job and detected skill; jobs with no skill give no row.

    ``explode_outer`` plus a NULL filter keeps Spark from inferring a
    ``size(skills) > 0`` filter below the projection, which would evaluate the
    skill regexes a second time when ``skills`` is computed in the same plan.
    """
    return (
        jobs.select("job_id", *extra, F.explode_outer("skills").alias("skill"))
        .where(F.col("skill").isNotNull())
        .select("job_id", "skill", *extra)
    )


def jobs_export(jobs: DataFrame) -> DataFrame:
    """The jobs table without the skills array, which CSV cannot hold."""
    return jobs.drop("skills")


def feature_rows(raw: DataFrame, feature: str) -> DataFrame:
    """(job_id, collected_date, <feature>) for every raw row, repeats kept."""
    return enrich(raw).select("job_id", "collected_date", feature)


def filter_computed(df: DataFrame, condition: F.Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated on ``df``'s projected columns.

    A plain filter on a column computed in the same plan is pushed below the
    projection with the column's expression inlined, and a filter does not share
    repeated subexpressions, so the lowercased text and the rules would run once
    per reference.  As a generator (one row when the condition holds, none
    otherwise) the condition reads the computed column and stays above the
    projection.  Use ``where`` on stored tables, where pushdown reaches the scan.
    """
    keep = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")

"""Views across collection runs: run profiles, new and gone postings, lifetimes and changes.

A run is identified by its ``collected_date``.  Job ids are exact text; the empty
string counts as NULL, and NULL ids take part only where a report counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.schemas import RAW_COLUMNS

#: JSON that loses nothing of a row: NULLs are written, and times to the microsecond.
EXACT_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
COMPARED_COLUMNS = [c for c in RAW_COLUMNS if c not in ("job_id", "collected_date")]


def _job_id() -> F.Column:
    return F.nullif(F.col("job_id"), F.lit(""))


def digest(columns: list[str]) -> F.Column:
    """A SHA-256 of the columns' values that tells NULL from every text: what a shuffle carries of a long row."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), EXACT_JSON), 256))


def raw_run_profile(raw: DataFrame) -> DataFrame:
    """Per run: rows, distinct rows (NULLs equal), distinct non-NULL job ids, rows without an id."""
    return raw.groupBy("collected_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(digest(raw.columns)).alias("distinct_rows"),
        F.count_distinct(_job_id()).alias("distinct_jobs"),
        F.count_if(_job_id().isNull()).alias("null_id_rows"),
    ).orderBy("collected_date")


def _run_sequence(raw: DataFrame) -> DataFrame:
    """Distinct runs numbered in time order.  One row per run: a small, ordered list."""
    runs = raw.select("collected_date").distinct()
    return runs.withColumn("seq", F.row_number().over(Window.orderBy("collected_date")))


def collection_totals(raw: DataFrame) -> DataFrame:
    """Per run: rows, distinct postings, postings first seen in it, postings gone since the run before."""
    runs = _run_sequence(raw)
    rows = raw.groupBy("collected_date").agg(F.count(F.lit(1)).alias("row_count"))
    seen = (
        raw.select(_job_id().alias("job_id"), "collected_date")
        .where(F.col("job_id").isNotNull())
        .distinct()
        .join(runs, "collected_date")
    )
    w = Window.partitionBy("job_id").orderBy("seq")
    marked = seen.select(
        "job_id", "seq",
        (F.row_number().over(w) == 1).alias("is_new"),
        F.lead("seq").over(w).alias("next_seq"),
    )
    per_run = marked.groupBy("seq").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if("is_new").alias("new_postings")
    )
    # A posting present in run s and absent from run s + 1 is gone at s + 1.
    gone = (
        marked.where(F.col("next_seq").isNull() | (F.col("next_seq") > F.col("seq") + 1))
        .groupBy((F.col("seq") + 1).alias("seq"))
        .agg(F.count(F.lit(1)).alias("gone_postings"))
    )
    return (
        runs.join(rows, "collected_date")
        .join(per_run, "seq", "left")
        .join(gone, "seq", "left")
        .select(
            "collected_date", "row_count",
            F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
            F.coalesce("new_postings", F.lit(0)).cast("long").alias("new_postings"),
            F.coalesce("gone_postings", F.lit(0)).cast("long").alias("gone_postings"),
        )
        .orderBy("collected_date")
    )


def posting_lifetime(raw: DataFrame) -> DataFrame:
    """Per job id: first and last run that saw it and the number of runs."""
    return (
        raw.select(_job_id().alias("job_id"), "collected_date")
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.min("collected_date").alias("first_seen"),
            F.max("collected_date").alias("last_seen"),
            F.count_distinct("collected_date").alias("runs"),
        )
    )


def posting_survival(raw: DataFrame, skills: DataFrame) -> DataFrame:
    """Share of postings still listed after so many days, for each skill and for all (skill NULL).

    ``skills`` has a row for each posting and skill.  Postings that the latest run saw are still
    listed: they count among those at risk up to their age and never as gone, so the share
    isn't biased by how recent they are.
    """
    latest = raw.agg(F.max("collected_date").alias("latest"))
    ages = posting_lifetime(raw).join(latest).select(
        "job_id", F.expr("timestampdiff(DAY, first_seen, last_seen)").cast("int").alias("days"), (F.col("last_seen") < F.col("latest")).alias("gone")
    )
    everyone = ages.select(F.lit(None).cast("string").alias("skill"), "days", "gone")
    by_age = (
        everyone.unionAll(ages.join(skills, "job_id").select("skill", "days", "gone")).groupBy("skill", "days")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_if("gone").alias("left_count"))
    )
    older = Window.partitionBy("skill").orderBy(F.desc("days"))
    younger = Window.partitionBy("skill").orderBy("days")
    return (
        by_age.withColumn("at_risk", F.sum("postings").over(older)).where("left_count > 0")
        .withColumn("listed_share", F.product(1 - F.col("left_count") / F.col("at_risk")).over(younger))
        .select("skill", "days", "at_risk", "left_count", "listed_share")
    )


def posting_reappearance(sightings: DataFrame) -> DataFrame:
    """Per return of a posting after a gap: the run that last saw it, the run that sees it again, the runs between."""
    seen = sightings.select(_job_id().alias("job_id"), "collected_date").distinct()
    w = Window.partitionBy("job_id").orderBy("seq")
    return (
        seen.where(F.col("job_id").isNotNull())
        .join(_run_sequence(sightings), "collected_date")
        .select(
            "job_id", F.lag("collected_date").over(w).alias("last_seen"), F.col("collected_date").alias("returned_at"),
            (F.col("seq") - F.lag("seq").over(w) - 1).cast("long").alias("missed_runs"),
        )
        .where("missed_runs > 0")
    )


def posting_changes(raw: DataFrame) -> DataFrame:
    """Per job id and run after its first: the columns that differ from the previous run that saw it.

    Values are compared as stored (NULL equals NULL, text exactly).  Copies of a
    row within one run count once.  Rows are shuffled once, with a digest in place of
    the description; a copy differs from the row before it in nothing, so it adds no change.
    """
    versions = raw.where(F.col("job_id").isNotNull() & (F.col("job_id") != "")).withColumn(
        "description", digest(["description"])
    )
    w = Window.partitionBy("job_id").orderBy("collected_date")
    prev = F.lag(F.struct(*COMPARED_COLUMNS, "collected_date")).over(w)
    with_prev = versions.select("job_id", "collected_date", *COMPARED_COLUMNS, prev.alias("_prev"))
    changed = F.array_remove(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col("_prev")[c]), F.lit(c)).otherwise(F.lit(""))
                for c in COMPARED_COLUMNS
            ]
        ),
        "",
    )
    return (
        with_prev.where(F.col("_prev").isNotNull())
        .select("job_id", "collected_date", F.col("_prev.collected_date").alias("previous_date"), changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per non-NULL job id: its row with the greatest collected_date (text cleaned).

    Rows equal in (collected_date, job_id) are copies, so the choice within the
    latest run does not matter.
    """
    from jobmarket.operators.jobs import clean_raw

    cleaned = clean_raw(raw).where(F.col("job_id").isNotNull())
    w = Window.partitionBy("job_id").orderBy(F.col("collected_date").desc())
    return cleaned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def run_ledger_check(runs: DataFrame, pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ledger run: pages landed, raw rows saved, and whether the data contradict the status."""
    page_counts = pages.groupBy("run_id").agg(F.count_distinct("page_id").alias("pages"))
    raw_counts = raw.groupBy("collected_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    joined = runs.join(page_counts, "run_id", "left").join(
        raw_counts, runs["collected_at"] == raw_counts["collected_date"], "left"
    )
    pages_n = F.coalesce(F.col("pages"), F.lit(0)).cast("long")
    raw_n = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    issue = (
        F.when((F.col("status") == "completed") & (pages_n == 0) & (raw_n == 0), F.lit("no_data"))
        .when((F.col("status") == "stopped") & (raw_n > 0), F.lit("saved_but_stopped"))
    )
    return joined.select(
        "run_id", "status", "collected_at", pages_n.alias("pages"), raw_n.alias("raw_rows"), issue.alias("issue")
    ).orderBy("run_id")

"""Market segments: filters over the dashboard dimensions and what a segment page shows."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.operators import counts as C
from jobmarket.operators.jobs import filter_computed
from jobmarket.session import checkpoint_root

SEGMENT_DIMENSIONS = ("region", "municipality", "search_term", "workplace_type", "years_experience")


def allowed(column: str, values: Iterable | None) -> Column:
    """True where ``column`` is one of ``values``; a listed ``None`` admits NULL (a blank choice)."""
    if values is None:
        return F.lit(True)
    values = list(values)
    present = [v for v in values if v is not None]
    conds = []
    if present:
        conds.append(F.col(column).isin(present))
    if len(present) < len(values):
        conds.append(F.col(column).isNull())
    if not conds:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


def segment(
    jobs: DataFrame,
    region: Iterable | None = None,
    municipality: Iterable | None = None,
    search_term: Iterable | None = None,
    workplace_type: Iterable | None = None,
    years_experience: Iterable | None = None,
    computed: bool = False,
) -> DataFrame:
    """Jobs rows matching every given filter list exactly (no trimming or case folding).

    Lists on raw columns (region, municipality, search term) are plain filters
    that reach the scan.  Lists on derived columns (workplace type, years) are
    applied with ``filter_computed`` when ``computed`` says the features are
    derived in the same plan.
    """
    filters = {
        "region": region,
        "municipality": municipality,
        "search_term": search_term,
        "workplace_type": workplace_type,
        "years_experience": years_experience,
    }
    derived = ("workplace_type", "years_experience")
    plain = reduce(lambda a, b: a & b, [allowed(c, v) for c, v in filters.items() if not (computed and c in derived)])
    rows = jobs.where(plain)
    if computed and any(filters[c] is not None for c in derived):
        rows = filter_computed(rows, reduce(lambda a, b: a & b, [allowed(c, filters[c]) for c in derived]))
    return rows


def segment_skills(segment_rows: DataFrame) -> DataFrame:
    """Postings per skill within a segment; skills absent from it get no row."""
    skills = (
        segment_rows.select(F.explode_outer("skills").alias("skill")).where(F.col("skill").isNotNull())
    )
    return C.count_by(skills, ["skill"])


def segment_employers(segment_rows: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` employers of a segment with their place."""
    return C.top_employers(segment_rows.groupBy("employer").count(), k)


def segment_geography(segment_rows: DataFrame) -> DataFrame:
    """Postings per place, subtotals per region and a grand total, told apart by ``level``.

    Region subtotals and the total are sums over the per-place counts, so the
    segment's rows are aggregated once.  The total row exists even for an empty
    segment.
    """
    place = segment_rows.groupBy("region", "municipality").count()
    region = place.groupBy("region").agg(F.sum("count").cast("long").alias("count"))
    total = place.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"))
    return (
        place.select(F.lit("place").alias("level"), "region", "municipality", "count")
        .unionByName(region.select(F.lit("region").alias("level"), "region", F.lit(None).cast("string").alias("municipality"), "count"))
        .unionByName(total.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("municipality"), "count"))
    )


def skill_demand_cube(jobs: DataFrame) -> DataFrame:
    """Job-skill rows counted by every segment dimension and skill, NULL being a value in each."""
    rows = jobs.select(*SEGMENT_DIMENSIONS, F.explode_outer("skills").alias("skill")).where(
        F.col("skill").isNotNull()
    )
    return rows.groupBy(*SEGMENT_DIMENSIONS, "skill").count()


def overview(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The overview page as one long table of (section, rank, label, detail, value).

    Every section comes from one grouping-sets aggregate over the jobs rows
    (workplace type, years, skill, place, employer), so the features are
    computed and shuffled once.  The aggregate, one row per distinct value of
    each dimension, is checkpointed (written to the session's checkpoint
    folder) so that all sections read it instead of recomputing it.
    """
    dims = ["workplace_type", "years_experience", "region", "municipality", "employer"]
    rows = C.job_skill_rows(jobs, *dims)
    sets = rows.groupingSets(
        [["workplace_type"], ["years_experience"], ["skill"], ["region", "municipality"], ["employer"]],
        *dims, "skill",
    ).agg(
        F.count_if("first").alias("jobs"),
        F.count("skill").alias("links"),
        *[F.grouping(c).alias(f"_g_{c}") for c in ["workplace_type", "years_experience", "skill", "region", "employer"]],
    )
    checkpoint_root(jobs.sparkSession)
    sets = sets.checkpoint(eager=True)

    def grouped(c: str) -> Column:
        return F.col(f"_g_{c}") == 0

    is_skill = grouped("skill") & F.col("skill").isNotNull()
    totals = sets.agg(
        F.coalesce(F.sum(F.when(grouped("workplace_type"), F.col("jobs"))), F.lit(0)).alias("total_jobs"),
        F.coalesce(F.sum(F.when(grouped("skill"), F.col("links"))), F.lit(0)).alias("total_job_skill_rows"),
        F.count_if(is_skill).alias("total_unique_skills"),
        F.count_if(grouped("region")).alias("total_locations"),
        F.count_if(grouped("employer")).alias("total_employers"),
    ).unpivot([], C.SUMMARY_COLUMNS, "label", "value")

    def section(df: DataFrame, name: str, label: Column, rank: Column, detail: Column, value: Column) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"), rank.cast("int").alias("rank"), label.cast("string").alias("label"),
            detail.cast("string").alias("detail"), value.cast("long").alias("value"),
        )

    none = F.lit(None)
    skill_counts = sets.where(is_skill).select("skill", F.col("links").alias("count"))
    place_counts = sets.where(grouped("region")).select("region", "municipality", F.col("jobs").alias("count"))
    return (
        section(totals, "totals", F.col("label"), none, none, F.col("value"))
        .unionByName(section(sets.where(grouped("workplace_type")), "workplace", F.col("workplace_type"), none, none, F.col("jobs")))
        .unionByName(section(sets.where(grouped("years_experience")), "years", F.col("years_experience"), none, none, F.col("jobs")))
        .unionByName(section(C.top_skills(skill_counts, k), "skills", F.col("skill"), F.col("rank"), none, F.col("count")))
        .unionByName(
            section(C.top_locations(place_counts, k), "locations", F.col("municipality"), F.col("rank"), F.col("region"), F.col("count"))
        )
    )

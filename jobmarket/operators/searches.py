"""How the search terms of a run perform: yield per term and overlap between terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.session import checkpoint_root


def term_yield(hits: DataFrame) -> DataFrame:
    """Per (run, term) with accepted hits: hits, distinct job ids (NULLs as one), ids kept after first-hit dedup.

    One pass over the hits.  They are first aggregated per (run, term, job id),
    keeping the count and the earliest (page offset, position); map-side partial
    aggregation absorbs hot keys such as a run's NULL ids.  The first term of each
    (run, job id) is then ranked over groups of at most one row per search term.
    """
    per_job = hits.groupBy("run_id", "term_rank", "job_id").agg(
        F.min("search_term").alias("search_term"),
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("page_offset", "pos")).alias("at"),
    )
    w = Window.partitionBy("run_id", "job_id").orderBy("term_rank", "at")
    ranked = per_job.withColumn("_first", F.row_number().over(w) == 1)
    return ranked.groupBy("run_id", "term_rank").agg(
        F.min("search_term").alias("search_term"),
        F.sum("n").cast("long").alias("hits"),
        F.count(F.lit(1)).alias("distinct_jobs"),
        F.count_if("_first").alias("won_jobs"),
    )


def term_overlap(hits: DataFrame) -> DataFrame:
    """Per run and pair of terms (a < b): job ids found by both.

    Each job id's set of terms is aggregated first, then job ids are counted per
    distinct term set, and only those term sets are expanded into term pairs.
    The expansion is bounded by the number of search terms, not by the data.
    """
    term_sets = (
        hits.where(F.col("job_id").isNotNull())
        .groupBy("run_id", "job_id")
        .agg(F.array_sort(F.collect_set("term_rank")).alias("terms"))
        .where(F.size("terms") >= 2)
        .groupBy("run_id", "terms")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    pairs = F.flatten(
        F.transform(
            "terms",
            lambda a: F.transform(F.filter("terms", lambda b: b > a), lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))),
        )
    )
    return (
        term_sets.select("run_id", "jobs", F.explode(pairs).alias("p"))
        .groupBy("run_id", F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b"))
        .agg(F.sum("jobs").cast("long").alias("shared_jobs"))
    )


def search_term_plan(hits: DataFrame, terms: DataFrame) -> DataFrame:
    """Search terms ordered by how many postings each adds to those before it, with the share covered so far.

    Postings are counted once per set of terms that find them.  Each place is then one small
    aggregate over these sets, of one row per search term; ties go to the lower rank.
    """
    spark = hits.sparkSession
    checkpoint_root(spark)
    names = terms.groupBy("term_rank").agg(F.min("search_term").alias("search_term"))
    sets = (
        hits.where(F.col("job_id").isNotNull())
        .join(names, "term_rank", "left_semi")
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_set("term_rank")).alias("terms"))
        .groupBy("terms")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .checkpoint()
    )

    def gains(left: DataFrame) -> dict[int, int]:
        per_term = left.select(F.explode("terms").alias("term"), "jobs").groupBy("term").agg(F.sum("jobs").alias("jobs"))
        return {r.term: r.jobs for r in per_term.collect()}

    waiting = {r.term_rank: r.search_term for r in names.collect()}
    found = added = gains(sets)
    total = sets.agg(F.sum("jobs")).first()[0]
    rows, covered = [], 0
    while waiting:
        best = min(waiting, key=lambda rank: (-added.get(rank, 0), rank))
        new = added.get(best, 0)
        covered += new
        share = covered / total if total else None
        rows.append((len(rows) + 1, best, waiting.pop(best), found.get(best, 0), new, covered, share))
        if new:
            sets = sets.where(~F.array_contains("terms", F.lit(best)))
            added = gains(sets)
    return spark.createDataFrame(
        rows, "place int, term_rank int, search_term string, found bigint, added bigint, covered bigint, share double"
    )

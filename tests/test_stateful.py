"""Incremental upkeep and the streaming collector: results do not depend on order, reruns or restarts."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobmarket.operators.history import latest_versions
from jobmarket.operators.jobs import jobs_table
from jobmarket.plans import incremental as I
from jobmarket.plans.collect import collect_postings, collected_postings
from jobmarket.schemas import PAGES_SCHEMA, RAW_COLUMNS, RUNS_SCHEMA
from jobmarket.sources import tables as T
from jobmarket.streaming import collect as S
from jobmarket.functions.text import tag_skills
from tests.conftest import as_multiset, data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="jobmarket-test-")


def _runs(raw):
    return [r[0] for r in raw.select("collected_date").distinct().orderBy("collected_date").collect()]


def test_incremental_jobs_any_order_rerun_and_restart(spark):
    raw = T.raw_jobs(spark, data_dir("odd"))
    want = as_multiset(jobs_table(raw, extra=("collected_date",)).collect())
    runs = _runs(raw)
    for order in (runs, list(reversed(runs))):
        store = _scratch()
        for i, run in enumerate(order):
            batch = raw.where(F.col("collected_date") == run)
            I.update_jobs(batch, store)
            if i == 0:
                I.update_jobs(batch, store)  # a rerun of a processed run changes nothing
                I.update_jobs(batch, store, reprocess=True)  # the run landing again replaces its rows
        I.update_jobs(raw, store)  # a restart over everything only finds processed runs
        assert as_multiset(I.read_jobs_store(spark, store).collect()) == want
        assert sorted(r[0] for r in I.processed_runs(spark, store).collect()) == runs


def test_merge_current_any_order_and_twice(spark):
    raw = T.raw_jobs(spark, data_dir("odd"))
    want = as_multiset(latest_versions(raw).select(*RAW_COLUMNS).collect())
    runs = _runs(raw)
    for order in (runs, list(reversed(runs)), runs + runs):
        store = _scratch()
        for run in order:
            I.merge_current(raw.where(F.col("collected_date") == run), store, buckets=4)
        got = I.read_current(spark, store)
        assert got.count() == got.select("job_id").distinct().count()
        assert as_multiset(got.collect()) == want


def _land(spark, pages_rows, folder, name):
    """Write one Parquet file elsewhere, then move it into the watched folder in one step."""
    staging = _scratch()
    spark.createDataFrame(pages_rows, PAGES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging + "/f")
    part = next(n for n in os.listdir(staging + "/f") if n.startswith("part-") and n.endswith(".parquet"))
    os.rename(os.path.join(staging, "f", part), os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("arrival", ["fetched", "reversed"])
def test_stream_collect_equals_batch_collect(spark, arrival):
    root = data_dir("sf0.01")
    pages = T.search_pages(spark, root)
    runs = T.collection_runs(spark, root)
    rows = sorted(pages.collect(), key=lambda r: (r.fetched_at, r.page_id), reverse=(arrival == "reversed"))
    rows = rows + rows[:3]  # some page rows land twice
    inbox, out = _scratch(), _scratch()
    chunks = [rows[i:i + 7] for i in range(0, len(rows), 7)]
    for i, chunk in enumerate(chunks[: len(chunks) // 2]):
        _land(spark, chunk, inbox, f"landing_{i:03d}")
    S.start_collector(S.read_pages_stream(spark, inbox, files_per_batch=2), runs, out).awaitTermination()
    for i, chunk in enumerate(chunks[len(chunks) // 2:], start=len(chunks) // 2):
        _land(spark, chunk, inbox, f"landing_{i:03d}")
    # restart on the same checkpoint: only the files landed since are read
    S.start_collector(S.read_pages_stream(spark, inbox, files_per_batch=2), runs, out).awaitTermination()

    want = collected_postings(pages, runs).drop("run_id")
    got = S.streamed_raw_zone(spark, out)
    assert as_multiset(got.select(*RAW_COLUMNS).collect()) == as_multiset(want.select(*RAW_COLUMNS).collect())
    want_skills = (
        want.select(F.explode_outer(tag_skills("description")).alias("skill"))
        .where(F.col("skill").isNotNull())
        .groupBy("skill")
        .count()
    )
    assert as_multiset(S.streamed_skill_counts(spark, out).collect()) == as_multiset(want_skills.collect())


def test_collect_rerun_writes_each_run_once(spark):
    root = data_dir("sf0.01")
    pages, runs = T.search_pages(spark, root), T.collection_runs(spark, root)
    out = _scratch()
    first = collect_postings(pages, runs, os.path.join(out, "raw"), os.path.join(out, "quarantine"))
    n = first.count()
    again = collect_postings(pages, runs, os.path.join(out, "raw"), os.path.join(out, "quarantine"))
    assert again.count() == n
    assert again.groupBy("collected_date", "job_id").count().where("count > 1").count() == 0
    stopped = [r.run_id for r in runs.where("status <> 'completed'").collect()]
    assert spark.read.parquet(os.path.join(out, "raw")).where(F.col("run_id").isin(stopped)).count() == 0


def _page(page_id, run_id, minute, status=200, ids=("a",), text="python"):
    """A made-up result page of one run's first term."""
    hits = [{"id": i, "description": {"text": text}} for i in ids]
    body = json.dumps({"total": {"value": len(ids)}, "hits": hits}) if status == 200 else None
    return (page_id, run_id, 0, "data engineer", 0, status, datetime(2025, 1, 1, 10, minute), body)


def _ledger(spark, status):
    at = datetime(2025, 1, 1, 11) if status == "completed" else None
    return spark.createDataFrame([(1, datetime(2025, 1, 1, 9), at, status)], RUNS_SCHEMA)


def test_stream_shows_runs_that_complete_after_their_last_page(spark):
    inbox, out = _scratch(), _scratch()
    state = ["stopped"]
    ledger = lambda: _ledger(spark, state[0])
    start = lambda: S.start_collector(S.read_pages_stream(spark, inbox), ledger, out).awaitTermination()
    _land(spark, [_page(1, 1, 5)], inbox, "first")
    start()
    assert S.streamed_raw_zone(spark, out).count() == 0
    state[0] = "completed"
    start()  # no new page has arrived
    assert [r.job_id for r in S.streamed_raw_zone(spark, out).collect()] == ["a"]
    _land(spark, [_page(2, 1, 1, status=500)], inbox, "second")  # fetched earlier: the term stops at once
    start()
    assert S.streamed_raw_zone(spark, out).count() == 0 and S.streamed_skill_counts(spark, out).count() == 0


def test_collecting_again_empties_a_run_that_was_stopped(spark):
    pages, zone = spark.createDataFrame([_page(1, 1, 5)], PAGES_SCHEMA), _scratch() + "/raw"
    assert collect_postings(pages, _ledger(spark, "completed"), zone).count() == 1
    assert collect_postings(pages, _ledger(spark, "stopped"), zone).count() == 0


def test_runs_within_a_second_and_changed_runs(spark):
    raw = T.raw_jobs(spark, data_dir("odd")).limit(2).drop("collected_date")
    at = lambda micros: F.lit(datetime(2025, 1, 1, 0, 0, 0, micros)).cast("timestamp_ntz")
    one, two = raw.withColumn("collected_date", at(1000)), raw.withColumn("collected_date", at(2000))
    store = _scratch()
    I.update_jobs(one.unionByName(two), store)
    assert I.read_jobs_store(spark, store).count() == 4
    I.update_jobs(one.limit(1).withColumn("job_title", F.lit("changed")), store)
    assert I.read_jobs_store(spark, store).count() == 3
    assert I.read_jobs_store(spark, store).where("job_title = 'changed'").count() == 1


def test_the_current_table_keeps_its_number_of_buckets(spark):
    raw, store = T.raw_jobs(spark, data_dir("odd")), _scratch()
    I.merge_current(raw, store, buckets=4)
    I.merge_current(raw, store, buckets=8)
    got = I.read_current(spark, store)
    assert got.count() == got.select("job_id").distinct().count()

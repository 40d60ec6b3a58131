"""Search term plan, stored versions and run exports on rows made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from jobmarket.operators.searches import search_term_plan
from jobmarket.plans import incremental
from jobmarket.plans.versions import add_run, add_runs, read_versions
from jobmarket.schemas import RAW_COLUMNS, RAW_SCHEMA, TERMS_SCHEMA
from jobmarket.session import scratch_path


def _raw(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def test_search_term_plan_places_every_term(spark):
    hits = [(0, "a"), (0, "b"), (1, "b"), (1, "c"), (1, "d"), (1, "d"), (2, "a"), (2, None), (9, "z")]
    terms = spark.createDataFrame([(2, "z"), (0, "x"), (1, "y"), (3, "none")], TERMS_SCHEMA)
    got = search_term_plan(spark.createDataFrame(hits, "term_rank int, job_id string"), terms).orderBy("place").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "y", 3, 3, 3, 0.75), (2, 0, "x", 2, 1, 4, 1.0), (3, 2, "z", 1, 0, 4, 1.0), (4, 3, "none", 0, 0, 4, 1.0),
    ]
    empty = search_term_plan(spark.createDataFrame([], "term_rank int, job_id string"), terms).collect()
    assert [(r.place, r.share) for r in empty] == [(1, None), (2, None), (3, None), (4, None)]


def test_history_of_versions_adds_each_run_once(spark):
    days = [datetime(2024, 1, d) for d in (1, 2, 3)]
    runs = [
        [{"job_id": "a", "region": ""}, {"job_id": "a"}, {"job_id": "b", "region": "x"}],
        [{"job_id": "a"}, {"job_id": "b", "region": "y"}, {"job_id": ""}],
        [{"job_id": "b", "region": "y"}],
    ]
    store = scratch_path(spark, "versions")
    for day, rows in [*zip(days, runs), (days[0], []), (days[2], [])]:  # the last two are known already
        add_run(_raw(spark, rows), day, store)
    got = {(r.job_id, r.region, r.valid_from, r.valid_to, r.runs) for r in read_versions(spark, store).collect()}
    assert got == {("a", None, days[0], days[2], 2), ("b", "x", days[0], days[1], 1), ("b", "y", days[1], None, 2)}
    with pytest.raises(ValueError):
        add_run(_raw(spark, []), datetime(2024, 1, 1, 12), store)


def test_history_takes_many_runs_in_one_pass(spark):
    """A posting that changes, pauses, comes back unchanged and is landed twice, added in every split of four runs."""
    days = [datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    seen = [(0, "a", "x"), (1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (3, "a", "y"), (0, "b", "x"), (2, "b", "x"), (3, "b", "x"), (1, "c", None)]
    rows = _raw(spark, [{"job_id": j, "region": r, "collected_date": days[d]} for d, j, r in seen])
    want = {
        ("a", "x", days[0], days[2], 2), ("a", "y", days[2], None, 2), ("b", "x", days[0], days[1], 1),
        ("b", "x", days[2], None, 2), ("c", None, days[1], days[2], 1),
    }
    for split in (0, 1, 2, 3):
        store = scratch_path(spark, "versions")
        if split:
            add_runs(rows.where(F.col("collected_date") < F.lit(str(days[split])).cast("timestamp_ntz")), store)
        add_runs(rows, store)  # runs that are there already change nothing
        got = [(r.job_id, r.region, r.valid_from, r.valid_to, r.runs) for r in read_versions(spark, store).collect()]
        assert len(got) == len(want) and set(got) == want


def _jobs_run(spark, action) -> int:
    """How many Spark jobs ``action`` starts."""
    spark.sparkContext.setJobGroup("counted", "counted")
    try:
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_an_update_goes_on_after_the_last_recorded_step(spark, monkeypatch):
    days = [datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = _raw(spark, [{"job_id": j, "collected_date": day} for day in days for j in "ab"])
    store, write, written = scratch_path(spark, "store"), incremental.overwrite_partitions, []
    monkeypatch.setattr(incremental, "ROWS_AT_ONCE", 3)  # two runs in the first step, one in the second

    def stop(df, path, partition_by):
        if path.endswith("/jobs"):
            written.append(path)
            if len(written) == 2:
                raise RuntimeError("stopped")
        write(df, path, partition_by)

    monkeypatch.setattr(incremental, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.update_jobs(rows, store)
    assert sorted(r[0] for r in incremental.processed_runs(spark, store).collect()) == days[:2]
    incremental.update_jobs(rows, store)
    assert len(written) == 3 and incremental.read_jobs_store(spark, store).count() == 6

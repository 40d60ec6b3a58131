"""History across runs on small hand-made runs, including odd rows."""

from datetime import datetime

from jobmarket.operators import history as H
from jobmarket.schemas import RAW_SCHEMA

R1, R2, R3 = datetime(2024, 1, 1, 6), datetime(2024, 2, 1, 6), datetime(2024, 3, 1, 6)


def _row(job_id, run, employer="Alfa", description="Python", vacancies=1):
    # made up for the test: one raw posting row
    return (job_id, "Engineer", employer, None, None, "Malmö", "Skåne", None, None, None, True, vacancies,
            description, "data engineer", run)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_collection_totals_leave_and_return(spark):
    raw = _raw(spark, [
        _row("1", R1), _row("2", R1), _row("2", R1), _row(None, R1),
        _row("2", R2), _row("3", R2), _row("", R2),
        _row("1", R3), _row("3", R3),
    ])
    got = {r.collected_date: (r.row_count, r.postings, r.new_postings, r.gone_postings) for r in H.collection_totals(raw).collect()}
    assert got == {R1: (4, 2, 2, 0), R2: (3, 2, 1, 1), R3: (2, 2, 0, 1)}


def test_lifetime_counts_runs_once(spark):
    raw = _raw(spark, [_row("1", R1), _row("1", R1), _row("1", R3), _row("", R2), _row(None, R2)])
    rows = [tuple(r) for r in H.posting_lifetime(raw).collect()]
    assert rows == [("1", R1, R3, 2)]


def test_changes_compare_as_stored(spark):
    raw = _raw(spark, [
        _row("1", R1, employer="Alfa"),
        _row("1", R2, employer="alfa"),  # case differs
        _row("1", R3, employer="alfa", description=""),  # empty text differs from text
        _row("2", R1, vacancies=None), _row("2", R2, vacancies=None),  # NULL equals NULL: no change
        _row("3", R1), _row("3", R1), _row("3", R3, vacancies=2),  # copies in a run count once
    ])
    got = {(r.job_id, r.collected_date): (r.previous_date, r.changed) for r in H.posting_changes(raw).collect()}
    assert got == {
        ("1", R2): (R1, ["employer"]),
        ("1", R3): (R2, ["description"]),
        ("3", R3): (R1, ["number_of_vacancies"]),
    }


def test_latest_versions_take_the_newest_run(spark):
    raw = _raw(spark, [_row("1", R2, employer="New"), _row("1", R1, employer="Old"), _row(None, R3), _row("", R3)])
    rows = [(r.job_id, r.employer, r.collected_date) for r in H.latest_versions(raw).collect()]
    assert rows == [("1", "New", R2)]


def test_raw_run_profile_counts_copies_and_missing_ids(spark):
    raw = _raw(spark, [_row("1", R1), _row("1", R1), _row(None, R1), _row("", R1), _row("2", R1)])
    row = H.raw_run_profile(raw).first()
    assert (row.row_count, row.distinct_rows, row.distinct_jobs, row.null_id_rows) == (5, 4, 2, 2)


def test_rows_that_differ_by_a_microsecond_are_distinct(spark):
    first, second = (list(_row("1", R1)) for _ in range(2))
    first[3], second[3] = datetime(2024, 1, 1, 6, 0, 0, 1), datetime(2024, 1, 1, 6, 0, 0, 2)
    assert H.raw_run_profile(_raw(spark, [tuple(first), tuple(second), tuple(second)])).first().distinct_rows == 2

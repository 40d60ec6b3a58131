"""Quality checks on hand-made rows with odd values."""

from datetime import datetime

from jobmarket.operators import quality as Q
from jobmarket.operators.jobs import jobs_table
from jobmarket.schemas import RAW_SCHEMA

RUN = datetime(2024, 2, 1, 6)


def _row(job_id, employer, region="Skåne", municipality="Malmö", published=None, deadline=None, description="x"):
    # made up for the test: one raw posting row
    return (job_id, "Engineer", employer, published, deadline, municipality, region, None, None, None, None, None,
            description, "data engineer", RUN)


def test_employer_name_variants_unicode_space_and_case(spark):
    raw = spark.createDataFrame([
        _row("1", "Alfa AB"), _row("2", "ALFA AB "), _row("3", "\u00a0alfa ab\t"), _row("4", "Alfa  AB"),
        _row("5", "Beta"), _row("6", "Beta"), _row("7", "Åsa Café"), _row("8", "åsa café"), _row("9", ""), _row("10", None),
    ], RAW_SCHEMA)
    got = {r.normal_name: (r.spellings, r.postings) for r in Q.employer_name_variants(jobs_table(raw)).collect()}
    assert got == {
        "alfa ab": (sorted(["\u00a0alfa ab\t", "ALFA AB ", "Alfa AB"]), 3),
        "åsa café": (sorted(["åsa café", "Åsa Café"]), 2),
    }


def test_null_profile_counts_empty_and_missing(spark):
    raw = spark.createDataFrame([_row("1", ""), _row("2", None, region=" "), _row(None, "Beta", municipality="")], RAW_SCHEMA)
    got = {r.column_name: (r.row_count, r.nulls, r.empties) for r in Q.null_profile(raw).collect()}
    assert len(got) == 15
    assert got["employer"] == (3, 1, 1)
    assert got["region"] == (3, 0, 0)
    assert got["municipality"] == (3, 0, 1)
    assert got["job_id"] == (3, 1, 0)
    assert got["experience"] == (3, 3, 0)


def test_missing_location_treats_empty_as_missing_but_not_spaces(spark):
    raw = spark.createDataFrame([
        _row("1", "A", region=""), _row("2", "A", municipality=" "), _row("3", "A", region=None), _row("4", "A"),
    ], RAW_SCHEMA)
    assert sorted(r.job_id for r in Q.missing_location(jobs_table(raw)).collect()) == ["1", "3"]


def test_deadline_before_publication(spark):
    raw = spark.createDataFrame([
        _row("1", "A", published=datetime(2024, 1, 10, 9), deadline=datetime(2024, 1, 5, 23, 59, 59)),
        _row("2", "A", published=datetime(2024, 1, 10, 9), deadline=datetime(2024, 1, 10, 8)),
        _row("3", "A", published=datetime(2024, 1, 10, 9), deadline=datetime(2024, 2, 10)),
        _row("4", "A", published=None, deadline=datetime(2024, 1, 1)),
    ], RAW_SCHEMA)
    got = {r.job_id: r.days_before for r in Q.deadline_before_publication(raw).collect()}
    assert got == {"1": 5, "2": 0}

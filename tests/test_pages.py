"""The paged search scan against a row-by-row walk of the paging rules."""

import json
from datetime import datetime, timedelta

import pytest

from jobmarket.operators.dedup import first_hits
from jobmarket.schemas import PAGES_SCHEMA
from jobmarket.sources import pages as P
from jobmarket.sources import tables as T
from tests import brute
from tests.conftest import as_multiset, data_dir

T0 = datetime(2025, 1, 1, 8, 0, 0)


def _hits(n, start=0):
    # made up for the test: minimal hits with ids and a description
    return [{"id": str(start + i), "description": {"text": f"python {i}"}} for i in range(n)]


def _pages(spec, run_id=1, term_rank=0):
    """spec: list of (offset, status, number of hits or None for no body, total or None)."""
    rows = []
    for k, (offset, status, n, total) in enumerate(spec):
        body = None
        if n is not None:
            doc = {"hits": _hits(n, offset)}
            if total is not None:
                doc["total"] = {"value": total}
            body = json.dumps(doc)
        rows.append((k + 1 + 100 * term_rank, run_id, term_rank, f"term {term_rank}", offset, status,
                     T0 + timedelta(seconds=k), body))
    return rows


PAGING_CASES = {
    "normal end": ([(0, 200, 100, 150), (100, 200, 50, 150)], [0, 100], "total"),
    "stop at total": ([(0, 200, 100, 100), (100, 200, 5, 105)], [0], "total"),
    "error keeps earlier pages": ([(0, 200, 100, 300), (100, 500, None, None), (200, 200, 100, 300)], [0], "status"),
    "empty page stops": ([(0, 200, 100, 300), (100, 200, 0, 300), (200, 200, 100, 300)], [0], "empty"),
    "absent total is zero": ([(0, 200, 100, None), (100, 200, 100, None)], [0], "total"),
    "nothing for a term": ([(0, 429, 0, None)], [], "status"),
    "gap": ([(0, 200, 100, 500), (200, 200, 100, 500)], [0], "gap"),
    "first offset missing": ([(100, 200, 100, 500)], [], "gap"),
    "arrival order does not matter": ([(200, 200, 10, 210), (0, 200, 100, 210), (100, 200, 100, 210)], [0, 100, 200], "total"),
}


@pytest.mark.parametrize("case", sorted(PAGING_CASES))
def test_paging_rules(spark, case):
    spec, offsets, reason = PAGING_CASES[case]
    pages = spark.createDataFrame(_pages(spec), PAGES_SCHEMA)
    got = sorted(r.page_offset for r in P.accepted_pages(pages).collect())
    assert got == offsets
    report = P.paging_report(pages).collect()
    assert [r.stop_reason for r in report] == [reason]
    assert report[0].pages_accepted == len(offsets)


def test_malformed_and_copies(spark):
    rows = _pages([(0, 200, 100, 1000), (100, 200, 100, 1000), (200, 200, 100, 1000)])
    rows.append(rows[0])  # the same page row landed twice
    late_copy = list(rows[1])
    late_copy[0], late_copy[6] = 99, T0 + timedelta(days=2)  # same offset, other page id, fetched later
    late_copy[7] = "{not json"
    rows.append(tuple(late_copy))
    truncated = list(rows[2])
    truncated[7] = rows[2][7][:50]  # made up for the test: a truncated body
    rows[2] = tuple(truncated)
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert sorted(r.page_offset for r in P.accepted_pages(pages).collect()) == [0, 100]
    assert [r.stop_reason for r in P.paging_report(pages).collect()] == ["malformed"]
    flat = P.flatten_postings(pages)
    assert flat.count() == 200  # the copy of page 0 is read once
    quarantined = {(r.page_id, r.reason) for r in P.quarantine_bad_pages(pages).collect()}
    assert quarantined == {(3, "malformed"), (99, "malformed")}


def test_flatten_absent_null_and_wrong_types(spark):
    # made up for the test: hits with absent keys, JSON null parents, empty strings and bad dates
    hits = [
        {"id": "1"},
        {"id": "2", "employer": None, "workplace_address": {"municipality": "", "region": "Skåne"}},
        {"id": "3", "publication_date": "2024-02-30T00:00:00", "application_deadline": "2024-01-02 08:00:00",
         "experience_required": "yes", "number_of_vacancies": "3"},
        {"id": "4", "publication_date": "2024-01-02T08:00:00", "experience_required": True, "number_of_vacancies": 2,
         "description": {"text": "  Python  "}, "unknown": {"x": 1}},
    ]
    body = json.dumps({"total": {"value": 4}, "hits": hits, "extra": [1, 2]})
    pages = spark.createDataFrame([(1, 7, 0, "data engineer", 0, 200, T0, body)], PAGES_SCHEMA)
    rows = {r.job_id: r for r in P.flatten_postings(pages).collect()}
    assert rows["1"].employer is None and rows["1"].description is None
    assert rows["2"].employer is None and rows["2"].municipality is None and rows["2"].region == "Skåne"
    assert rows["3"].publication_date is None and rows["3"].application_deadline is None
    assert rows["3"].experience is None and rows["3"].number_of_vacancies is None
    assert rows["4"].publication_date == datetime(2024, 1, 2, 8, 0, 0)
    assert rows["4"].experience is True and rows["4"].number_of_vacancies == 2
    assert rows["4"].description == "  Python  "
    assert [rows[k].pos for k in "1234"] == [0, 1, 2, 3]


FLAT_COLUMNS = ["run_id", "term_rank", "page_offset", "pos", "search_term", "job_id", "job_title", "employer",
                "publication_date", "application_deadline", "municipality", "region", "category", "type", "hours",
                "experience", "number_of_vacancies", "description"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_row_by_row_walk(spark, folder):
    pages_df = T.search_pages(spark, data_dir(folder))
    pages = [r.asDict() for r in pages_df.collect()]
    want_pages = brute.accepted(pages)
    got_pages = P.accepted_pages(pages_df).collect()
    key = ("run_id", "term_rank", "page_offset", "page_id", "hits", "total")
    assert as_multiset([tuple(r[k] for k in key) for r in got_pages]) == as_multiset(
        [tuple(p[k] for k in key) for p in want_pages]
    )
    want_flat = brute.flatten(want_pages)
    got_flat = P.flatten_postings(pages_df)
    assert as_multiset(got_flat.select(*FLAT_COLUMNS).collect()) == as_multiset(
        [tuple(r[c] for c in FLAT_COLUMNS) for r in want_flat]
    )
    keys = ["run_id", "job_id", "term_rank", "page_offset", "pos"]
    assert as_multiset(first_hits(got_flat).select(*keys).collect()) == as_multiset(
        [tuple(r[c] for c in keys) for r in brute.first_hits(want_flat)]
    )


def test_first_hits_ignore_partitioning(spark):
    pages_df = T.search_pages(spark, data_dir("sf0.01"))
    flat = P.flatten_postings(pages_df)
    one = as_multiset(first_hits(flat.repartition(1)).collect())
    many = as_multiset(first_hits(flat.repartition(13, "job_id")).collect())
    assert one == many


def test_term_yield_with_null_ids_and_repeats(spark):
    from jobmarket.operators.searches import term_yield

    # made up for the test: hits of one run over three terms, with NULL ids and repeats
    hits = [
        (1, 0, 0, 0, "a", "1"), (1, 0, 0, 1, "a", None), (1, 0, 0, 2, "a", "1"), (1, 0, 100, 0, "a", None),
        (1, 1, 0, 0, "b", None), (1, 1, 0, 1, "b", "2"), (1, 1, 0, 2, "b", "1"),
        (1, 2, 0, 0, "c", "2"), (1, 2, 0, 1, "c", "3"), (2, 2, 0, 0, "c", None),
    ]
    df = spark.createDataFrame(hits, "run_id long, term_rank int, page_offset int, pos int, search_term string, job_id string")
    got = {(r.run_id, r.term_rank): (r.hits, r.distinct_jobs, r.won_jobs) for r in term_yield(df).collect()}
    rows = [dict(zip(["run_id", "term_rank", "page_offset", "pos", "search_term", "job_id"], h)) for h in hits]
    won = brute.first_hits(rows)
    want = {}
    for key in {(r["run_id"], r["term_rank"]) for r in rows}:
        mine = [r for r in rows if (r["run_id"], r["term_rank"]) == key]
        want[key] = (len(mine), len({r["job_id"] for r in mine}), sum((w["run_id"], w["term_rank"]) == key for w in won))
    assert got == want


def test_hit_that_is_not_an_object_keeps_the_page(spark):
    # made up for the test: a hits array with a bare number and a JSON null among the hits
    body = json.dumps({"total": {"value": 4}, "hits": [{"id": "a"}, 3, None, {"id": "d", "headline": "Dev"}]})
    pages = spark.createDataFrame([(1, 7, 0, "data engineer", 0, 200, T0, body)], PAGES_SCHEMA)
    accepted = P.accepted_pages(pages).collect()
    assert [(r.page_offset, r.hits) for r in accepted] == [(0, 4)]
    rows = sorted(P.flatten_postings(pages).select("pos", "job_id", "job_title").collect())
    assert [tuple(r) for r in rows] == [(0, "a", None), (1, None, None), (2, None, None), (3, "d", "Dev")]
    page = {"page_id": 1, "run_id": 7, "term_rank": 0, "search_term": "data engineer", "page_offset": 0,
            "status": 200, "fetched_at": T0, "body": body}
    want = brute.flatten(brute.accepted([page]))
    assert [(r["pos"], r["job_id"]) for r in want] == [(0, "a"), (1, None), (2, None), (3, "d")]

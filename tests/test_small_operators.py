"""Small building blocks: stamping, term labels, unions, key order, page size, CSV inference."""

import os
import tempfile
from datetime import datetime

from jobmarket.operators import counts as C
from jobmarket.plans.collect import stamp_collected
from jobmarket.schemas import PAGES_SCHEMA
from jobmarket.sources import pages as P


def test_stamp_and_label_and_union(spark):
    # made up for the test: two tiny hit frames
    a = spark.createDataFrame([("1",), ("2",)], "job_id string")
    b = spark.createDataFrame([("2",)], "job_id string")
    tagged = [P.tag_search_term(a, "data engineer", 0), P.tag_search_term(b, "data analyst", 1)]
    both = stamp_collected(P.union_searches(tagged), datetime(2024, 2, 1, 6, 0, 0, 123456))
    rows = sorted((r.job_id, r.search_term, r.term_rank, r.collected_date) for r in both.collect())
    assert rows == [
        ("1", "data engineer", 0, datetime(2024, 2, 1, 6)),
        ("2", "data analyst", 1, datetime(2024, 2, 1, 6)),
        ("2", "data engineer", 0, datetime(2024, 2, 1, 6)),
    ]
    assert dict(both.dtypes)["collected_date"] == "timestamp_ntz"


def test_order_by_key_puts_null_first(spark):
    counts = spark.createDataFrame([(3, 1), (None, 4), (0, 2)], "years_experience int, count long")
    assert [r.years_experience for r in C.order_by_key(counts, "years_experience").collect()] == [None, 0, 3]


def test_page_size_is_a_parameter(spark):
    t0 = datetime(2025, 1, 1)
    body = '{"total": {"value": 25}, "hits": [{"id": "x"}]}'
    rows = [(i, 1, 0, "t", off, 200, t0, body) for i, off in enumerate([0, 10, 20, 30])]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert sorted(r.page_offset for r in P.accepted_pages(pages, page_size=10).collect()) == [0, 10, 20]
    assert [r.page_offset for r in P.accepted_pages(pages).collect()] == [0]

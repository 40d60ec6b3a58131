"""Values that look right and are not, in made-up pages, dates and descriptions."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from jobmarket.functions.text import extract_years
from jobmarket.schemas import PAGES_SCHEMA
from jobmarket.sources import pages as P


def _pages(spark, *bodies):
    rows = [(i, i, 0, "data engineer", 0, 200, datetime(2025, 1, 1), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_text_after_the_json_object_makes_a_body_malformed(spark):
    good = json.dumps({"hits": [{"id": "a"}]})
    pages = _pages(spark, good, good + " xx", good + ", {}", good + " \n")
    assert sorted(r.page_id for r in P.accepted_pages(pages).collect()) == [0, 3]
    assert {r.page_id: r.reason for r in P.quarantine_bad_pages(pages).collect()} == {1: "malformed", 2: "malformed"}


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    body = json.dumps({"hits": [{"id": "a", "publication_date": "2025-01-01T00:00:00\n", "application_deadline": "2025-01-01T00:00:00"}]})
    row = P.flatten_postings(_pages(spark, body)).first()
    assert row.publication_date is None and row.application_deadline == datetime(2025, 1, 1)


def test_years_in_digits_of_any_script(spark):
    texts = ["minst 5 år", "minst \U0001d7d3 år", "minst ٥ år", "minst ５ år"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(extract_years(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [5] * 4

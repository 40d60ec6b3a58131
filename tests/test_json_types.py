"""Result pages whose values have other JSON types than expected, against Python's JSON reader."""

import json
from datetime import datetime

import pytest
from jobmarket.schemas import PAGES_SCHEMA
from jobmarket.sources import pages as P
from jobmarket.sources import tables as T
from tests import brute
from tests.conftest import as_multiset, data_dir

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def _hits(pages):
    """Every hit of the readable pages, each page once."""
    readable = {p.page_id: brute._body(p.body) for p in pages if p.status == 200}
    for body in readable.values():
        hits = body.get("hits") if body else None
        yield from hits if isinstance(hits, list) else []


def _kind(hit, path):
    for key in path.split("."):
        if not isinstance(hit, dict) or key not in hit:
            return "absent"
        hit = hit[key]
    return KINDS[type(hit)]


def test_postings_of_the_next_version_match_a_row_by_row_reading(spark):
    pages = T.preview_pages(spark, data_dir("sf0.01"))
    want = brute.flatten(brute.accepted([r.asDict() for r in pages.collect()]))
    got = P.flatten_postings(pages)
    assert as_multiset(got.collect()) == as_multiset([tuple(row[c] for c in got.columns) for row in want])


def test_bodies_that_are_not_json_by_the_standard(spark):
    # Made up for the test: bodies that lax readers take for objects, and one with repeated keys.
    bodies = ["{'hits': [{'id': 'q'}]}", '{"hits": [{"id": "q"}]} done', '{"hits": [{"id": NaN}]}', '[{"hits": []}]', "null", " ", "",
              '{"hits": [{"id": "q"}],}', ' {"hits": [{"id": "a", "id": "q"}], "hits": [{"id": "q"}]} ']
    rows = [(i, i, 0, "t", 0, 200, datetime(2025, 1, 1), body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert [(r.page_id, r.hits) for r in P.accepted_pages(pages).collect()] == [(8, 1)]
    assert sorted(r.page_id for r in P.quarantine_bad_pages(pages).collect()) == list(range(8))
    assert [r.job_id for r in P.flatten_postings(pages).collect()] == ["q"]

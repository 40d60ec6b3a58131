"""Physical plans have the shape the operators are designed for."""

import os
import tempfile
from jobmarket.operators.dedup import first_hits
from jobmarket.sources import pages as P
from jobmarket.sources import tables as T
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_hit_dedup_limits_before_the_shuffle(spark):
    hits = P.flatten_postings(T.search_pages(spark, data_dir("sf0.001")))
    plan = first_hits(hits)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2  # partial limit below the exchange, final above it

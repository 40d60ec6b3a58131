"""Stored summaries and features against plain counts over all rows."""
from hashlib import sha256

import pytest
from jobmarket.plans import features, summaries
from jobmarket.session import scratch_path
from jobmarket.sources import tables as T
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]
FEATURES_SQL = """
    SELECT sha256(description), count(DISTINCT nullif(job_id, '')), count(*), min(collected_date)
    FROM raw_jobs WHERE description <> '' GROUP BY description"""
#: Pairs of filter values of current postings, from the postings themselves.
PAIRS = ["region", "municipality", "search_term", "workplace_type", "years_experience"]


def test_known_texts_are_not_worked_on_again(spark):
    raw, store = T.raw_jobs(spark, data_dir("odd")), scratch_path(spark, "features")
    features.take_in(raw, store)
    before = spark.read.parquet(f"{store}/features").count()
    features.take_in(raw, store)
    assert spark.read.parquet(f"{store}/features").count() == before

"""Phrases of a large list in texts, against a regular expression for each phrase."""

import re

import pytest
from pyspark.sql import functions as F
from jobmarket.operators.history import latest_versions
from jobmarket.operators.mentions import as_phrase, mentions
from jobmarket.sources import tables as T


def current_rows(spark, root):
    return latest_versions(T.raw_jobs(spark, root)).collect()


def _occurs(phrase, text):
    at = text.find(phrase)
    word = lambda c: c.isalnum() and not c.isspace() or c == "_"
    while at >= 0:
        end = at + len(phrase)
        if not (at and word(text[at - 1])) and not (end < len(text) and word(text[end])):
            return True
        at = text.find(phrase, at + 1)
    return False


def test_mentions_match_a_search_for_every_phrase(spark):
    # Made up for the test: phrases with odd characters, inside each other, without words, never found.
    phrases = ["C#", "c", ".NET", "data", "Data Science", "science", "power-bi", "++", "C++", r"a\Eb", "under_score", "score", "å ä", "missing word",
               "  Padded\t", "", None, "$1", "(x", "data"]
    texts = ["C# and C++, not c_sharp", "ASP.NET or .net; data  science", "DATA SCIENCE data-science", "power-bi powerbi ++", r"x a\Eb y",
             "under_score", "Å Ä padded", None, "", "++", "costs $1 (x) c", "science\ndata", "c#x xc#", "data science"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    named = spark.createDataFrame([(p,) for p in phrases], "phrase string").select(as_phrase(F.col("phrase")).alias("phrase"))
    want = {(i, p.strip().lower()) for i, t in enumerate(texts) if t for p in phrases if p and _occurs(p.strip().lower(), t.lower())}
    got = mentions(rows, named).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want

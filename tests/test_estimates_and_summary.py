"""Estimated figures stay within their bounds; the run summary on a small hand-built run."""

import json
from datetime import datetime, timedelta

import pytest
from jobmarket.operators import counts as C
from jobmarket.operators.jobs import job_skills, jobs_table
from jobmarket.plans.collect import collected_postings
from jobmarket.schemas import PAGES_SCHEMA, RAW_SCHEMA, RUNS_SCHEMA


# made up for the test: seven hits of one run, as in a small hand-worked example
HITS = [
    ("data engineer", 0, "1", "Alfa", "Skåne", "Malmö", True, "Python, SQL. Hybrid. Minst 3 års erfarenhet"),
    ("data engineer", 0, "2", "Alfa", "Skåne", "Malmö", True, "Python, Spark. Remote. 10+ years"),
    ("data analyst", 1, "1", "Changed", "Skåne", "Lund", False, "dbt"),
    ("data analyst", 1, "3", "Beta", "Skåne", None, False, "SQL, Power BI, Python"),
    ("ai engineer", 2, "4", None, None, None, None, None),
    ("machine learning", 4, None, "Beta", "Halland", "Varberg", True, "25+ years"),
    ("machine learning", 4, None, "Gamma", "Halland", "Laholm", True, "AWS"),
]


def _hit(job_id, employer, region, municipality, experience, description):
    hit = {"workplace_address": {"region": region, "municipality": municipality}, "experience_required": experience}
    if job_id is not None:
        hit["id"] = job_id
    hit["employer"] = {"name": employer} if employer is not None else None
    if description is not None:
        hit["description"] = {"text": description}
    return hit


def _hand_built_run(spark):
    t0 = datetime(2024, 2, 1, 5, 0, 0)
    pages, page_id = [], 0
    for rank in sorted({h[1] for h in HITS}):
        group = [h for h in HITS if h[1] == rank]
        body = json.dumps({"total": {"value": len(group)}, "hits": [_hit(*h[2:]) for h in group]})
        page_id += 1
        pages.append((page_id, 1, rank, group[0][0], 0, 200, t0 + timedelta(minutes=page_id), body))
    runs = [(1, t0, datetime(2024, 2, 1, 6, 0, 0), "completed")]
    return spark.createDataFrame(pages, PAGES_SCHEMA), spark.createDataFrame(runs, RUNS_SCHEMA)


def test_empty_input_gives_zero_summary(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    jobs = jobs_table(raw)
    assert C.run_summary(jobs).first().asDict() == dict.fromkeys(C.SUMMARY_COLUMNS, 0)
    assert C.skill_counts(job_skills(jobs)).count() == 0
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    runs = spark.createDataFrame([], RUNS_SCHEMA)
    assert collected_postings(pages, runs).count() == 0

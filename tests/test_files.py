"""CSV round trips, single-file exports and publishing."""

import os
import tempfile
from datetime import datetime

import pytest
from jobmarket.plans.publish import publish
from jobmarket.sources import tables as T
from tests.conftest import data_dir

# made up for the test: awkward but plausible raw rows
AWKWARD = [
    ("007", "Data Engineer", "Alfa, AB", datetime(2024, 1, 2, 8), datetime(2024, 2, 1, 23, 59, 59), "Malmö", "Skåne län",
     "IT", "Vanlig anställning", "Heltid", True, 1, 'Vi söker "dig".\nMinst 3 års erfarenhet\\', "data engineer",
     datetime(2024, 2, 1, 6)),
    ("008", "  Analyst  ", None, datetime(2024, 1, 3, 9, 30), None, None, "", None, None, None, False, None, "",
     "data analyst", datetime(2024, 2, 1, 6)),
    (None, "Ö title", "Beta\r\nGamma", None, None, "Lund", None, "x,y", '"', "'", None, 3, "line1\r\nline2 ; ✔️",
     "ai engineer", datetime(2024, 2, 1, 6)),
]


def _visible(folder):
    """Files of a folder without hidden ones (the local file system keeps .crc checksum files)."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def _scratch():
    return tempfile.mkdtemp(prefix="jobmarket-test-")


def test_pipeline_stops_before_publishing_on_failure(spark):
    from jobmarket.plans.pipeline import run_pipeline

    src = data_dir("sf0.001")
    pages, runs = T.search_pages(spark, src), T.collection_runs(spark, src)
    root = _scratch()
    blocked = os.path.join(_scratch(), "not_a_folder")
    with open(blocked, "w") as fh:
        fh.write("a file where the work folder should go")
    with pytest.raises(Exception):
        run_pipeline(pages, runs, root, blocked)
    assert os.listdir(root) == []
    summary = run_pipeline(pages, runs, root, _scratch()).first()
    assert summary.total_jobs == spark.read.parquet(os.path.join(root, "processed", "jobs.parquet")).count()

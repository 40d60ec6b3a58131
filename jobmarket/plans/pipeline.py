"""The whole run as one Spark application: collect, transform, report, publish.

Each stage starts only after the previous one has written its output, and any
failure raises before later stages write anything.  ``jobs`` is written once by
the transform and read back by every later stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobmarket.plans.collect import collect_postings
from jobmarket.plans.publish import publish
from jobmarket.plans.report import write_quality_report
from jobmarket.plans.transform import transform_postings


def run_pipeline(pages: DataFrame, runs: DataFrame, root: str, work: str) -> DataFrame:
    """Run every stage; publishes under ``root``, keeps intermediate zones under ``work``.

    Returns the run summary row of the published tables.
    """
    work = work.rstrip("/")
    raw = collect_postings(pages, runs, f"{work}/raw_zone", quarantine=f"{work}/quarantine")
    tables = transform_postings(raw, f"{work}/transform", exports=False)
    write_quality_report(tables["jobs"], f"{work}/quality", checks=tables["quality_checks"])
    publish(raw, tables, root)
    return tables["run_summary"]

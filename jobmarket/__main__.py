"""Command line: run the whole pipeline, or one named query, on a folder of input tables.

    python -m jobmarket pipeline --input DIR --publish URI --work URI
    python -m jobmarket query NAME --input DIR [--output URI] [--show N]

The Spark master and settings come from the usual ``spark-submit`` options or
``SPARK_*`` environment; this module only builds the session by name.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m jobmarket")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("pipeline", help="collect, transform, report and publish")
    run.add_argument("--input", required=True, help="folder with search_pages and collection_runs")
    run.add_argument("--publish", required=True, help="storage root to publish under")
    run.add_argument("--work", required=True, help="folder for the raw zone and intermediate outputs")
    one = sub.add_parser("query", help="run one named query")
    one.add_argument("name")
    one.add_argument("--input", required=True, help="folder of input tables")
    one.add_argument("--output", help="write the result here as Parquet instead of printing it")
    one.add_argument("--show", type=int, default=20, help="rows to print")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("jobmarket").getOrCreate()
    if args.command == "pipeline":
        from jobmarket.plans.pipeline import run_pipeline
        from jobmarket.sources import tables as T

        summary = run_pipeline(
            T.search_pages(spark, args.input), T.collection_runs(spark, args.input), args.publish, args.work
        )
        summary.show(truncate=False)
        return 0
    from jobmarket import queries

    fn = getattr(queries, args.name, None)
    if fn is None or args.name.startswith("_") or not callable(fn):
        print(f"unknown query: {args.name}", file=sys.stderr)
        return 2
    result = fn(spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

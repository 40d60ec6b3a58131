"""Scheduled refresh: bring the raw zone and the published outputs up to date, one execution for each day.

An execution for a day sees what had landed by the end of it.  It collects only the runs that
were completed or got pages since the execution before, works out job features only for runs
whose raw rows differ from before, and publishes a release: every dataset as of that day.
Days that were missed are caught up together: each step is one pass over what is new, for all
of them, and gives each day what its own execution would have given.

The rows that one execution saw of a run for the first time, or otherwise than before, are a
*part*.  Parts never change: a later part of the same run takes the former one's place.  So
datasets with a row for each posting are stored once and shared by all releases:

- ``raw/raw_jobs.csv``, ``processed/<name>.parquet`` and ``exports/<name>.csv``, by part;
- ``releases/<batch>/``: for the days caught up together, the tables of counts, the quality
  report and the manifest by ``run_date``, and ``parts.parquet``, which says when each part holds;
- ``current``: the batch that readers see, replaced when all of it is in place.

Below ``work`` lie ``raw_zone`` and ``quarantine`` (collected rows and unusable pages by batch)
and ``executions`` (the figures of each finished day), written last.  Days that stopped half way
published nothing and are done again as a whole; a day that is recorded is not done again.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.operators import counts as C
from jobmarket.operators import quality as Q
from jobmarket.operators.counts import SUMMARY_COLUMNS
from jobmarket.operators.jobs import jobs_table
from jobmarket.plans.collect import RAW_ZONE_SCHEMA, collect_postings, completed_runs
from jobmarket.plans.incremental import run_digests
from jobmarket.plans.publish import current_release, raw_path
from jobmarket.plans.storage import overwrite_partitions, read_parquet_or_empty, read_runs, replace_file, run_all, write_text
from jobmarket.plans.transform import EXPORT_TABLES, JOB_LEVEL_TABLES, PROCESSED_TABLES, TABLE_KEYS, derive_tables, export_path, processed_path, table_order
from jobmarket.schemas import JOBS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from jobmarket.session import written
from jobmarket.sources.csv import read_csv, write_csv_partitions

_DAY = T.StructField("run_date", T.DateType())
_NUMBER = T.StructField("number", T.LongType())
_PART = [T.StructField("batch", T.StringType()), _NUMBER]
#: ``until`` is the day of the part that took this one's place; saved rows have no ``run_id``.
PARTS_SCHEMA = T.StructType([
    *_PART,
    T.StructField("run_id", T.LongType()),
    T.StructField("collected_date", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
    T.StructField("digest", T.DecimalType(38, 0)),
    _DAY,
    T.StructField("until", T.DateType()),
])
SIZES_SCHEMA = T.StructType([*_PART, *(T.StructField(c, T.StringType()) for c in ("zone", "name")), T.StructField("count", T.LongType())])
EXECUTION_SCHEMA = T.StructType(
    [_DAY, *(T.StructField(c, T.LongType()) for c in [*SUMMARY_COLUMNS, "changed_runs"]), T.StructField("release", T.StringType())]
)
COUNT_KEYS = TABLE_KEYS | {"years_experience_counts": ["years_experience"]}
SAMPLES = {
    "sample_missing_location": (Q.missing_location, 20),
    "sample_remote_or_hybrid": (Q.remote_or_hybrid, 30),
    "sample_high_experience": (Q.high_experience, 30),
}
#: The days of a batch, numbered from 0, on which a row holds: from ``start`` up to before ``stop``.
HOLDS = ("start", "stop")


def _end(day: date) -> F.Column:
    return F.lit(day + timedelta(days=1)).cast("timestamp_ntz")


def landing_days(pages: DataFrame, runs: DataFrame, saved: DataFrame) -> list[date]:
    """The days on which a page landed, a run was completed or saved rows were collected, in order."""
    times = [pages.select("fetched_at"), completed_runs(runs).select("collected_at"), saved.select("collected_date")]
    days = [t.toDF("at").select(F.to_date("at").alias("day")).dropna().distinct() for t in times]
    return [row.day for row in days[0].union(days[1]).union(days[2]).distinct().orderBy("day").collect()]


def _recorded(spark: SparkSession, work: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{work.rstrip('/')}/executions", EXECUTION_SCHEMA)


def executions(spark: SparkSession, work: str) -> DataFrame:
    """One row for each finished day: ``run_date``, the headline figures and ``changed_runs``."""
    return _recorded(spark, work).drop("release")


def _executed(table: DataFrame, column: str, calendar: DataFrame) -> DataFrame:
    """Rows that are new in the batch, with the place and ``run_date`` of the execution that sees them first."""
    day = F.to_date(column)
    return table.join(F.broadcast(calendar), (day <= F.col("run_date")) & (F.col("previous").isNull() | (day > F.col("previous")))).drop("previous")


def _collect(pages: DataFrame, runs: DataFrame, work: str, batch: str, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collect each run anew for every day on which it was completed or got pages: these days, and their rows by ``number``."""
    done = completed_runs(runs).where("collected_at is not null").withColumn("at", F.to_date("collected_at"))
    landed = pages.select("run_id", F.to_date("fetched_at").alias("landed")).distinct()
    late = done.join(landed, "run_id").withColumn("at", F.greatest("at", "landed")).drop("landed")
    due = _executed(done.unionByName(late), "at", calendar).select("run_id", "collected_at", "run_date").distinct()
    due = written(due.withColumn("number", F.monotonically_increasing_id()), "refresh")
    # Each of these days has the run as it was then, as a run of its own.
    seen = pages.join(F.broadcast(due.select("run_id", "run_date", "number")), "run_id").where(F.to_date("fetched_at") <= F.col("run_date"))
    seen = seen.withColumn("run_id", F.col("number")).select(*pages.columns)
    then = due.select(F.col("number").alias("run_id"), "collected_at", F.lit("completed").alias("status"))
    collect_postings(seen, then, f"{work}/raw_zone/{batch}", quarantine=f"{work}/quarantine/{batch}")
    rows = read_runs(pages.sparkSession, f"{work}/raw_zone/{batch}", RAW_ZONE_SCHEMA)
    return due, rows.withColumnRenamed("run_id", "number").select(*RAW_COLUMNS, "number")


def _parts(former: DataFrame, units: DataFrame, raw: DataFrame, batch: str) -> DataFrame:
    """The former parts and those of the batch, without runs that are as they were before."""
    found = units.join(run_digests(raw, by=("number",)), ["number", "collected_date"], "left").fillna(0, ["rows", "digest"])
    known = former.drop("until").unionByName(found.withColumn("batch", F.lit(batch)))
    in_order, state = Window.partitionBy("run_id").orderBy("run_date"), F.struct("collected_date", "rows", "digest")
    is_run = F.col("run_id").isNotNull()
    kept = known.withColumn("same", is_run & F.coalesce(F.lag(state).over(in_order) == state, F.lit(False))).where("not same")
    return kept.withColumn("until", F.when(is_run, F.lead("run_date").over(in_order))).select(*PARTS_SCHEMA.names)


def _changed_runs(parts: DataFrame) -> DataFrame:
    """For each ``run_date``, how many collection times have other rows than the day before."""
    gained = parts.select("collected_date", "run_date", "rows", "digest")
    lost = parts.where("until is not null").select("collected_date", "until", -F.col("rows"), -F.col("digest"))
    moved = gained.union(lost).groupBy("collected_date", "run_date").agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
    return moved.where("rows <> 0 or digest <> 0").groupBy("run_date").agg(F.count(F.lit(1)).alias("changed_runs"))


def _daily_counts(counts: DataFrame, keys: list[str], calendar: DataFrame) -> DataFrame:
    """Counts of rows that hold from ``start`` to ``stop``, added up for each day; counts of zero are left out."""
    edges = F.array(
        F.struct(F.col("start").alias("place"), F.col("count").alias("change")),
        F.struct(F.col("stop").alias("place"), (-F.col("count")).alias("change")),
    )
    changes = counts.select(*keys, F.inline(edges)).groupBy(*keys, "place").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(*keys).orderBy("place")
    # The last change of a key is the end of its last rows.
    held = changes.select(*keys, F.sum("change").over(in_order).alias("count"), "place", F.lead("place").over(in_order).alias("next"))
    days = held.where("count > 0 and next is not null").select(*keys, "count", F.explode(F.expr("sequence(place, next - 1)")).alias("place"))
    return days.join(F.broadcast(calendar.select("place", "run_date")), "place").select("run_date", *keys, "count")


def _daily_sample(rows: DataFrame, n: int, calendar: DataFrame) -> DataFrame:
    """For each day, the first ``n`` of the rows that hold."""
    columns = [c for c in rows.columns if c not in HOLDS]
    few = Q.sample_rows(rows, n, by=HOLDS).select(*columns, F.explode(F.expr("sequence(start, stop - 1)")).alias("place"))
    return Q.sample_rows(few, n, by=("place",)).join(F.broadcast(calendar.select("place", "run_date")), "place").select("run_date", *columns)


def _summary(tables: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """The headline figures of each day, from its tables of counts: each holds a row for every distinct value."""
    figures = {
        "skill_counts": [F.sum("count").alias("total_job_skill_rows"), F.count(F.lit(1)).alias("total_unique_skills")],
        "workplace_type_counts": [F.sum("count").alias("total_jobs")],
        "location_counts": [F.count(F.lit(1)).alias("total_locations")],
        "employer_counts": [F.count(F.lit(1)).alias("total_employers")],
    }
    daily = [tables[name].groupBy("run_date").agg(*sums) for name, sums in figures.items()]
    found = reduce(lambda a, b: a.join(b, "run_date", "left"), daily, calendar.select("run_date"))
    return found.fillna(0).select("run_date", *SUMMARY_COLUMNS)


def _store_daily(table: DataFrame, path: str, order: list | None = None) -> DataFrame:
    """Store a table by ``run_date`` and return it read back."""
    table.orderBy("run_date", *(order or [])).write.partitionBy("run_date").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _write_quality_report(jobs: DataFrame, tables: dict[str, DataFrame], release: str, calendar: DataFrame, k: int = 20) -> None:
    """The quality report of each day, by ``run_date``."""
    sizes = jobs.groupBy(*HOLDS).agg(*Q.check_sizes())
    names = [c for c in sizes.columns if c not in HOLDS]
    checks = _daily_counts(sizes.unpivot([*HOLDS], names, "check_name", "count"), ["check_name"], calendar)
    every = calendar.select("run_date", F.explode(F.array(*map(F.lit, names))).alias("check_name"))
    report = {"checks": every.join(checks, ["run_date", "check_name"], "left").fillna(0).withColumnRenamed("count", "row_count")}
    report |= {name: _daily_sample(rows(jobs, by=HOLDS), n, calendar) for name, (rows, n) in SAMPLES.items()}
    for top, name in {"top_skills": "skill_counts", "top_locations": "location_counts", "top_employers": "employer_counts"}.items():
        report[top] = C.top_per_group(tables[name], ["run_date"], COUNT_KEYS[name], k)
    report |= {name: tables[name] for name in ("workplace_type_counts", "experience_counts", "years_experience_counts")}
    run_all(lambda name=name, table=table: _store_daily(table, f"{release}/quality/{name}.parquet") for name, table in report.items())


def publish_release(raw: DataFrame, tables: dict[str, DataFrame], root: str, batch: str, parts: DataFrame, former: DataFrame, calendar: DataFrame) -> None:
    """Add the raw zone, the exports and the manifest to the stored tables of a batch, and let readers see it.

    ``raw`` and the tables with a row for each posting hold the new parts only, by ``number``.
    """
    spark, release = raw.sparkSession, f"{root}/releases/{batch}"
    numbers = written(parts.where(F.col("batch") == batch).select("number").distinct(), "refresh")
    shared = {("raw", "raw_jobs"): raw, ("exports", "jobs"): tables["jobs"].drop("skills"), ("exports", "job_skills"): tables["job_skills"]}
    places = {(zone, name): f"{raw_path(root) if zone == 'raw' else export_path(root, name)}/batch={batch}" for zone, name in shared}
    counted = [n for n in EXPORT_TABLES if n not in JOB_LEVEL_TABLES]
    days = calendar.select("run_date")

    def export(name: str):
        ordered = tables[name].orderBy("run_date", *(table_order(name) or []))
        return lambda: write_csv_partitions(ordered, export_path(release, name), "run_date", days)

    run_all([
        *(lambda key=key: write_csv_partitions(shared[key].hint("rebalance", "number"), places[key], "number", numbers) for key in shared),
        *map(export, counted),
    ])

    # What the manifest says is counted in the files, each part once.
    def sizes(zone: str, name: str, table: DataFrame, by: str) -> DataFrame:
        return table.groupBy(by).agg(F.count(F.lit(1)).alias("count")).select(F.lit(zone).alias("zone"), F.lit(name).alias("name"), by, "count")

    by_part = [sizes(*key, read_csv(spark, places[key], table.schema), "number") for key, table in shared.items()]
    by_part += [sizes("processed", name, tables[name], "number") for name in JOB_LEVEL_TABLES]
    by_part = reduce(DataFrame.unionByName, by_part).withColumn("batch", F.lit(batch)).select(*SIZES_SCHEMA.names)
    known = former.unionByName(by_part)
    known.write.parquet(f"{release}/sizes.parquet")
    held = spark.read.schema(SIZES_SCHEMA).parquet(f"{release}/sizes.parquet").join(F.broadcast(_holding(parts, calendar)), ["batch", "number"])
    by_day = [_daily_counts(held.select("zone", "name", *HOLDS, "count"), ["zone", "name"], calendar).select("zone", "name", "run_date", "count")]
    by_day += [sizes("processed", name, tables[name], "run_date") for name in counted if name in PROCESSED_TABLES]
    by_day += [sizes("exports", name, read_csv(spark, export_path(release, name), tables[name].schema), "run_date") for name in counted]
    datasets = [*shared, *(("processed", n) for n in PROCESSED_TABLES), *(("exports", n) for n in counted)]
    every = days.select("run_date", F.inline(F.array(*(F.struct(F.lit(z).alias("zone"), F.lit(n).alias("name")) for z, n in datasets))))
    manifest = every.join(reduce(DataFrame.unionByName, by_day), ["run_date", "zone", "name"], "left").fillna(0)
    manifest.select("zone", "name", F.col("count").alias("row_count"), "run_date").coalesce(1).write.parquet(f"{release}/manifest.parquet")
    write_text(spark, f"{release}/name", batch)
    replace_file(spark, f"{release}/name", f"{root}/current")


def _holding(parts: DataFrame, calendar: DataFrame) -> DataFrame:
    """The parts that hold on some day of the batch, with the days on which they do."""
    place = calendar.select("place", "run_date")
    stop = place.select(F.col("place").alias("stop"), F.col("run_date").alias("until"))
    first = calendar.agg(F.min("run_date").alias("first"), F.count(F.lit(1)).cast("int").alias("days"))
    found = parts.join(place, "run_date", "left").join(stop, "until", "left").crossJoin(F.broadcast(first)).where("until is null or until > first")
    return found.select("batch", "number", F.coalesce("place", F.lit(0)).alias("start"), F.coalesce("stop", "days").alias("stop")).distinct()


def refresh_days(pages: DataFrame, runs: DataFrame, saved: DataFrame, work: str, root: str, days: list[date]) -> None:
    """Execute the refresh for each of ``days`` and publish them under ``root``, the same for all executions.

    ``saved`` holds raw rows kept from elsewhere; together with the rows collected from
    ``pages`` they are the raw zone.  Days are to be executed in order: those that are not
    later than the last recorded day change nothing.
    """
    spark, work, root = pages.sparkSession, work.rstrip("/"), root.rstrip("/")
    last = _recorded(spark, work).orderBy(F.col("run_date").desc()).first()
    days = sorted(day for day in set(days) if last is None or day > last.run_date)
    if not days:
        return
    batch = uuid.uuid4().hex
    release = f"{root}/releases/{batch}"
    before = [last and last.run_date, *days]
    calendar = written(spark.createDataFrame([(i, d, before[i]) for i, d in enumerate(days)], "place int, run_date date, previous date").coalesce(1), "refresh")
    pages, saved = pages.where(F.col("fetched_at") < _end(days[-1])), saved.where(F.col("collected_date") < _end(days[-1]))

    due, collected = _collect(pages, runs.where(F.col("collected_at") < _end(days[-1])), work, batch, calendar)
    # Saved rows are a part for each day; its number is negative.
    times = _executed(saved.select("collected_date").distinct(), "collected_date", calendar)
    times = written(times.select("collected_date", "run_date", (-1 - F.col("place")).cast("long").alias("number")), "refresh")
    raw = collected.unionByName(saved.join(F.broadcast(times), "collected_date").select(*RAW_COLUMNS, "number"))
    units = due.withColumnRenamed("collected_at", "collected_date").unionByName(times.withColumn("run_id", F.lit(None).cast("long")))
    former = {
        name: spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{root}/releases/{last.release}/{name}.parquet")
        for name, schema in (("parts", PARTS_SCHEMA), ("sizes", SIZES_SCHEMA))
    }
    _parts(former["parts"], units, raw, batch).write.parquet(f"{release}/parts.parquet")
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{release}/parts.parquet")
    raw = raw.join(F.broadcast(parts.where(F.col("batch") == batch).select("number").distinct()), "number", "left_semi").select(*RAW_COLUMNS, "number")

    # Transform: features of the new parts, then every table of counts for every day.
    jobs_path, links_path = (f"{processed_path(root, name)}/batch={batch}" for name in JOB_LEVEL_TABLES)
    overwrite_partitions(jobs_table(raw, extra=("number",)), jobs_path, ["number"])
    stored = spark.read.schema(T.StructType([*JOBS_SCHEMA.fields, *_PART])).parquet(processed_path(root, "jobs"))
    jobs = stored.join(F.broadcast(_holding(parts, calendar)), ["batch", "number"]).select(*JOBS_SCHEMA.names, *HOLDS)
    counts = derive_tables(jobs, by=HOLDS)
    new = spark.read.schema(T.StructType([*JOBS_SCHEMA.fields, _NUMBER])).parquet(jobs_path)
    links = derive_tables(new, by=("number",))["job_skills"]

    def daily(name: str):
        return lambda: _store_daily(_daily_counts(counts[name], COUNT_KEYS[name], calendar), processed_path(release, name), table_order(name))

    _, *stored_counts = run_all([lambda: overwrite_partitions(links, links_path, ["number"]), *map(daily, COUNT_KEYS)])
    tables = dict(zip(COUNT_KEYS, stored_counts)) | {"jobs": new, "job_skills": spark.read.schema(links.schema).parquet(links_path)}
    tables["run_summary"] = written(_summary(tables, calendar).coalesce(1), "refresh")

    _write_quality_report(jobs, tables, release, calendar)
    publish_release(raw, tables, root, batch, parts, former["sizes"], calendar)
    figures = tables["run_summary"].join(_changed_runs(parts), "run_date", "left").fillna(0).withColumn("release", F.lit(batch))
    # One file, so that either all days are recorded or none.
    figures.select(*EXECUTION_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{work}/executions")


def refresh(pages: DataFrame, runs: DataFrame, saved: DataFrame, work: str, root: str, day: date) -> None:
    """Execute the refresh for one day, as ``refresh_days`` does."""
    refresh_days(pages, runs, saved, work, root, [day])


def published_jobs(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """The jobs table as published for ``day``, one of the days of executions; for the last one if not given."""
    release = current_release(spark, root)
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{release}/parts.parquet")
    held = parts.where("until is null") if day is None else parts.where((F.col("run_date") <= day) & (F.col("until").isNull() | (F.col("until") > day)))
    jobs = spark.read.schema(T.StructType([*JOBS_SCHEMA.fields, *_PART])).parquet(processed_path(root, "jobs"))
    return jobs.join(F.broadcast(held.select("batch", "number").distinct()), ["batch", "number"], "left_semi").select(*JOBS_SCHEMA.names)

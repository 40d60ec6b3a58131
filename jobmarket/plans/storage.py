"""Small helpers over Hadoop paths, for any file system Spark writes to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.session import checkpoint_root


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file onto another, which it replaces in one step."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path, rename = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(target).toUri(), conf)
    context.rename(path(source), path(target), options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a short text into a new file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(conf).create(target, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a short file, None if there is none."""
    if not path_exists(spark, path):
        return None
    return "\n".join(row.value for row in spark.read.text(path).collect())


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet dataset at ``path``, or an empty frame of ``schema`` when nothing was written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for; others stay as they are.

    The ``rebalance`` hint clusters rows by the partition columns before the
    write, so each partition value is written by few tasks (few files), while
    adaptive execution splits a partition value that holds a large share of the
    rows instead of sending it to one task.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_runs(df: DataFrame, path: str, runs: DataFrame, finished: DataFrame | None = None) -> None:
    """Replace the given runs (``run_id``) in a store partitioned by ``run_id``, also by nothing.

    Spark replaces only partitions that receive rows.  A stored run that is left without
    any therefore gets a row marked ``placeholder``, which ``read_runs`` leaves out; so do
    the runs in ``finished``, to show that they were looked at.
    """
    spark = df.sparkSession
    marked = runs.limit(0) if finished is None else finished.select("run_id")
    marked = marked.unionAll(stored_runs(spark, path).join(runs, "run_id", "left_semi"))
    # Few numbers, written down so that the store isn't read while it is being replaced.
    checkpoint_root(spark)
    marked = marked.distinct().checkpoint()
    empty = [F.lit(None).cast(f.dataType).alias(f.name) if f.name != "run_id" else F.col("run_id") for f in df.schema]
    rows = df.withColumn("placeholder", F.lit(False)).unionByName(marked.select(*empty, F.lit(True).alias("placeholder")))
    overwrite_partitions(rows, path, ["run_id"])


def stored_runs(spark: SparkSession, path: str) -> DataFrame:
    """The runs (``run_id``) of a store partitioned by them, placeholders included."""
    return read_parquet_or_empty(spark, path, T.StructType([T.StructField("run_id", T.LongType())])).distinct()


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a store kept by ``replace_runs``; no rows when nothing was written."""
    marked = T.StructType([*schema.fields, T.StructField("placeholder", T.BooleanType())])
    return read_parquet_or_empty(spark, path, marked).where("not placeholder").drop("placeholder")


def run_all(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Spark schedules jobs submitted from several threads side by side, so many
    small writes overlap their fixed per-job cost.  The first failure is raised
    after every task has finished, so no write is left running unobserved.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        results, error = [], None
        for f in futures:
            try:
                results.append(f.result())
            except Exception as exc:
                error = error or exc
    if error is not None:
        raise error
    return results

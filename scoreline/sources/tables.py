"""Reading the stored tables and writing them back.

Tables live as parquet under one base folder (``<base>/<name>.parquet``). Writes never
replace what a running job is reading: a rewritten table goes to a new version folder,
and the partitioned results store replaces only the venue partitions an update touches.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.sources.files import arrow_file_system

TABLES = ("venue_roster", "listing_pages", "quiz_results", "result_pages", "result_docs",
          "venue_info", "venue_pages")

QUIZ_RESULTS_SCHEMA = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("quiz_week", T.StringType()),
    T.StructField("quiz_date", T.DateType()),
    T.StructField("placing", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
VENUE_INFO_SCHEMA = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue_address_line_1", T.StringType()),
    T.StructField("venue_address_line_2", T.StringType()),
    T.StructField("venue_address", T.StringType()),
    T.StructField("venue_link", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
ROSTER_SCHEMA = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
DASHBOARD_SCHEMA = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("html_venue_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("html_name", T.StringType()),
    T.StructField("has_results", T.BooleanType()),
    T.StructField("venue_link", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("address_line_1", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("label", T.StringType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def empty_like(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_if_kept(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """A stored table, or None when it has been lost."""
    return read_table(spark, base, name) if exists(spark, table_path(base, name)) else None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table, or an empty table of its schema when it does not exist yet."""
    if not exists(spark, path):
        return empty_like(spark, schema)
    return spark.read.schema(schema).format(fmt).load(path)


# ---------------------------------------------------------------- tables in parts

def replace_part(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``df`` as the part ``key = value`` of a table, in place of that part only."""
    (df.withColumn(key, F.lit(value)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


def read_part(spark: SparkSession, path: str, schema: T.StructType, key: str, value: str) -> DataFrame:
    """One part of a table; no rows if it was written without any."""
    whole = T.StructType([*schema.fields, T.StructField(key, T.StringType())])
    return read_or_empty(spark, path, whole).where(F.col(key) == value).drop(key)


# ---------------------------------------------------------------- versioned tables

def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version folder of a table and return its path.

    The version being read by the job is never overwritten; readers pick the newest
    version with :func:`latest_version`.
    """
    names = _versions(df.sparkSession, table_dir)
    path = f"{table_dir.rstrip('/')}/v={int(names[-1][2:]) + 1 if names else 1:020d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _versions(spark: SparkSession, table_dir: str, finished: bool = False) -> list[str]:
    """Version folders in the order they were begun; ``finished`` leaves out cut writes."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    done = spark._jvm.org.apache.hadoop.fs.Path
    return sorted(s.getPath().getName() for s in fs.listStatus(jvm_path)
                  if s.isDirectory() and s.getPath().getName().startswith("v=")
                  and (not finished or fs.exists(done(s.getPath(), "_SUCCESS"))))


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest version that was written to its end."""
    names = _versions(spark, table_dir, finished=True)
    return f"{table_dir.rstrip('/')}/{names[-1]}" if names else None


# ---------------------------------------------------------------- partitioned results store

def _partition_writer(folder_uri: str, key: str):
    """A ``mapInArrow`` function writing each key's rows as a file of ``<folder>/<key>=<value>``.

    Rows arrive sorted by key, so one file is open at a time. It is written under a name that
    readers ignore and moved into place when complete; a retried task replaces its own files.
    """
    def write(batches):
        import uuid

        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyarrow import fs as arrow_fs
        from pyspark import TaskContext

        filesystem, folder = arrow_fs.FileSystem.from_uri(folder_uri)
        name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        current = out = temp = None

        def finish():
            out.close()
            filesystem.move(temp, f"{current}/{name}")

        for batch in batches:
            keys = pc.run_end_encode(batch.column(key))
            rows, start = batch.drop_columns([key]), 0
            for value, end in zip(keys.values.to_pylist(), keys.run_ends.to_pylist()):
                part = f"{folder}/{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
                if part != current:
                    if out is not None:
                        finish()
                    filesystem.create_dir(part)
                    current, temp = part, f"{part}/_writing-{uuid.uuid4().hex}"
                    out = pq.ParquetWriter(temp, rows.schema, filesystem=filesystem)
                out.write_batch(rows.slice(start, end - start))
                start = end
        if out is not None:
            finish()
        yield from ()

    return write


def write_partitioned(df: DataFrame, path: str, key: str = "venue_id") -> None:
    """Create a store partitioned by ``key``, a whole number, in a folder that doesn't exist yet.

    ``rebalance`` lets AQE split a hot key over several writer tasks and merge small
    ones, so a venue holding a large share of rows does not end up in one task. Tasks write
    with Arrow's file-system client, as a folder per key costs Spark's own writer far more than
    its rows do; that one is used for file systems Arrow cannot open.
    """
    if exists(df.sparkSession, path):
        raise FileExistsError(path)
    rows, arrow = df.hint("rebalance", key), arrow_file_system(path)
    if arrow is None:
        rows.write.partitionBy(key).parquet(path)
        return
    filesystem, folder = arrow
    filesystem.create_dir(folder, recursive=True)
    written = rows.sortWithinPartitions(key).mapInArrow(_partition_writer(path, key), f"{key} long")
    written.write.format("noop").mode("overwrite").save()


def overwrite_partitions(df: DataFrame, path: str, key: str = "venue_id") -> None:
    """Replace exactly the partitions present in ``df``; every other partition stays.

    Dynamic partition overwrite; rows are rebalanced by key as in
    :func:`write_partitioned`.
    """
    (df.hint("rebalance", key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def partition_listing(spark: SparkSession):
    """List a folder with one partition folder per key in one wave of tasks.

    Spark lists many partition folders with a distributed job of up to 10,000 tasks,
    one per folder; for a store of small per-venue folders that is mostly task
    overhead. While a reader builds its file index (at ``spark.read...load``), the
    listing uses as many tasks as the cluster has cores, then the session's own
    setting is restored.
    """
    previous = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, previous)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     key: str = "venue_id") -> DataFrame:
    cols = [f.name for f in schema.fields]
    with partition_listing(spark):
        return spark.read.schema(schema).parquet(path).select(*cols)

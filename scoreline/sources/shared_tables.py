"""Tables that several jobs update at the same time without losing each other's changes.

A table is a folder with the data of each version and a small marker file per version that names
it. An update reads the newest version, merges its changes in, writes the result beside it and
then tries to create the next marker. Only one job can create it; one that comes too late merges
its changes into the version it missed and tries again. A failed update leaves no marker, so
the table stays as it was.

The file system has to refuse to create a file that exists, as HDFS and local disks do.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.sources.tables import empty_like

ATTEMPTS = 50
# Data folders that this process wrote and that are still there; only these are ever removed.
_OWN: set[str] = set()


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    return jvm_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def newest_version(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """Number and data folder of the newest version; 0 and None for a table that doesn't exist yet."""
    files, path = _file_system(spark, table)
    versions = path(f"{table}/versions")
    names = sorted(s.getPath().getName() for s in files.listStatus(versions)) if files.exists(versions) else []
    names = [n for n in names if n.isdigit()]
    if not names:
        return 0, None
    marker = path(f"{table}/versions/{names[-1]}")
    for _ in range(200):
        stream = files.open(marker)
        try:
            data = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        if data.endswith("\n"):
            return int(names[-1]), f"{table}/{data.strip()}"
        time.sleep(0.05)  # its writer has created the marker and is about to fill it
    raise RuntimeError(f"{marker} was never finished")


def _publish(spark: SparkSession, table: str, version: int, data: str) -> bool:
    """Make ``data`` the given version, unless another job already has."""
    files, path = _file_system(spark, table)
    try:
        stream = files.create(path(f"{table}/versions/{version:020d}"), False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName() or "already exists" in str(error.java_exception):
            return False
        raise
    stream.write(bytearray(f"{data}\n".encode()))
    stream.close()
    return True


def read_shared(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest version of the table; empty if there is none."""
    _, data = newest_version(spark, table)
    return empty_like(spark, schema) if data is None else spark.read.schema(schema).parquet(data)


def update_shared(spark: SparkSession, table: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]) -> int:
    """Save ``merge(current rows)`` as the next version and return its number.

    ``merge`` is called again with newer rows whenever another update was saved meanwhile, so it
    must not depend on how often it is called. Earlier versions that this process wrote are
    removed afterwards; an update that was still reading one starts again from the newest.
    """
    files, path = _file_system(spark, table)
    for _ in range(ATTEMPTS):
        version, current = newest_version(spark, table)
        data = f"data-{uuid.uuid4().hex}"
        saved = False
        try:
            rows = empty_like(spark, schema) if current is None else spark.read.schema(schema).parquet(current)
            merge(rows).select(*schema.fieldNames()).write.parquet(f"{table}/{data}")
            saved = _publish(spark, table, version + 1, data)
            if saved:
                _OWN.add(f"{table}/{data}")
        except (Py4JJavaError, PySparkException):
            if newest_version(spark, table)[0] == version:
                raise
        finally:
            if not saved:
                files.delete(path(f"{table}/{data}"), True)
        if saved:
            written = [d for d in list(_OWN) if d.startswith(f"{table}/")]
            newest = newest_version(spark, table)[1]  # after the list, so nothing in it is newer
            for old in set(written) - {newest}:
                files.delete(path(old), True)
                _OWN.discard(old)
            return version + 1
    raise RuntimeError(f"{table} was changed by others {ATTEMPTS} times in a row")


def set_columns(changes: DataFrame, key: str, stamp: str) -> Callable[[DataFrame], DataFrame]:
    """A merge rule: each row of ``changes`` sets its columns in the row of its ``key``.

    Other columns and other rows stay; keys that the table doesn't have are added. A row only
    gives way to one whose ``stamp`` is as new, so an old update that comes late changes nothing.
    """
    changed = [c for c in changes.columns if c != key]

    def merge(rows: DataFrame) -> DataFrame:
        new = changes.select(F.col(key).alias("_key"), F.struct(*changed).alias("_new"))
        newer = F.col("_key").isNotNull() & (F.col(stamp).isNull() | (F.col(f"_new.{stamp}") >= F.col(stamp)))

        def value(c: str) -> Column:
            return F.when(newer, F.col(f"_new.{c}")).otherwise(F.col(c)) if c in changed else F.col(c)

        return rows.join(new, F.col(key) == F.col("_key"), "full").select(
            F.coalesce(key, "_key").alias(key), *(value(c).alias(c) for c in rows.columns if c != key))

    return merge

"""Written intermediate tables and row keys shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.session import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the session's shared checkpoint folder and read it back.

    The result depends on files that every executor can read, not on the tasks that made
    them, so a lost executor costs only the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


# Folders that this process wrote, as long as their table is in use.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables made by :func:`written` that nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_key(text: str = "text") -> Column:
    """128-bit name of a whole text; a null text has the key of an empty one."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def with_others_apart(docs: DataFrame, used: Iterable[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage that keeps its rows' columns on the ``used`` ones, with all others in one struct,
    so that no name among them can clash with the stage's own."""
    used = {c.lower() for c in used}
    rest = [c for c in docs.columns if c.lower() not in used]
    if not rest:
        return stage(docs)
    packed = docs.select(*(c for c in docs.columns if c not in rest), F.struct(*rest).alias("other_columns"))
    return stage(packed).select(*(F.col("other_columns")[c].alias(c) if c in rest else F.col(c) for c in docs.columns))


def unused_name(df: DataFrame, stem: str) -> str:
    """A name for a helper column that no column of ``df`` has, in any case of letters."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem

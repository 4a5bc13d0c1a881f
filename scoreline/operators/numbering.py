"""Row numbers over a whole sorted table without one task holding all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PLACE_BITS = 33  # as monotonically_increasing_id has them: the partition above, the row within it below


def numbered(df: DataFrame, order: list[Column], path: str, name: str = "row_no") -> DataFrame:
    """The rows with their place in ``order``, from 1, as ``name``.

    The sort spreads rows over tasks by ranges, so a row's place is its place within its range
    plus the sizes of the ranges before. The sorted rows are written to ``path`` together with
    the range they fell in, so both figures belong to the same ranges even if a task is repeated.
    """
    spark = df.sparkSession
    place = "_place"
    df.orderBy(*order).withColumn(place, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    part = F.shiftright(place, _PLACE_BITS)
    # One row per range, a few thousand at most.
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", before.alias("_before"))
    within = F.col(place).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (rows.join(F.broadcast(starts), part == F.col("_part"))
            .select(*df.columns, (F.col("_before") + within + 1).alias(name)))

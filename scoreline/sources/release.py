"""Published CSV files: one named file per table, and a reader for files that write nulls as NA."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.session import fresh_dir
from scoreline.sources.csv_records import read_csv_texts
from scoreline.sources.files import CSV_FILE_ROWS, CSV_OPTIONS

NULL_MARKS = ("", "NA")
_CHUNK = 8 << 20


def write_one_csv(df: DataFrame, path: str) -> None:
    """Write a table as the single CSV file ``path``, with a header line and nulls as empty fields."""
    parts = fresh_dir(df.sparkSession, "csv-parts")
    df.write.options(**dict(CSV_OPTIONS, header="false", maxRecordsPerFile=CSV_FILE_ROWS)).csv(parts)
    header = ",".join('"' + c.replace('"', '""') + '"' if any(x in c for x in ',"\n\r') else c for c in df.columns) + "\n"
    join_files(df.sparkSession, parts, path, header)


def join_files(spark: SparkSession, parts: str, path: str, header: str) -> None:
    """Write ``header`` and then all files of the folder ``parts`` as the single file ``path``.

    Where the file system lets several writers fill one file, each task copies one part to its
    place; elsewhere one task appends them all. Only a few megabytes are held at a time, and the
    file appears under its name when it is whole.
    """
    from pyarrow import fs

    source, folder = fs.FileSystem.from_uri(parts)
    target, name = fs.FileSystem.from_uri(path)
    files = sorted((f.path, f.size) for f in source.get_file_info(fs.FileSelector(folder)) if f.base_name.startswith("part-"))
    begin, places = len(header.encode()), []
    for file, size in files:
        places.append((file, begin))
        begin += size
    target.create_dir(name.rsplit("/", 1)[0], recursive=True)
    shared = isinstance(target, fs.LocalFileSystem)

    def copy(batches: Iterable) -> Iterator:
        from pyarrow import fs

        source = fs.FileSystem.from_uri(parts)[0]
        for batch in batches:
            for k in batch["id"].to_pylist():
                if shared:
                    out = open(f"{name}.writing", "r+b")
                    out.seek(places[k][1])
                else:
                    out = fs.FileSystem.from_uri(path)[0].open_output_stream(f"{name}.writing")
                    out.write(header.encode())
                with out:
                    for file, _ in places[k:k + 1] if shared else places:
                        with source.open_input_stream(file) as part:
                            while chunk := part.read(_CHUNK):
                                out.write(chunk)
            yield batch

    if shared:
        with target.open_output_stream(f"{name}.writing") as out:
            out.write(header.encode())
    tasks = len(places) if shared else 1
    spark.range(0, tasks, 1, max(tasks, 1)).mapInArrow(copy, "id long").write.format("noop").mode("overwrite").save()
    target.move(f"{name}.writing", name)


def read_published_csv(spark: SparkSession, path: str, schema: T.StructType, null_marks: tuple[str, ...] = NULL_MARKS) -> DataFrame:
    """Read CSV with declared types, any field that is exactly one of ``null_marks`` as null, quoted or not.

    Fields are read as text first, since Spark's reader knows a single null mark and not inside quotes.
    """
    rows = read_csv_texts(spark, path, schema.names, dict(CSV_OPTIONS, mode="FAILFAST"))
    return rows.select(*(F.when(~F.col(f.name).isin(*null_marks), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema))


def lost_values(table: DataFrame, published: DataFrame, file_name: str) -> DataFrame:
    """Per column of a published table: rows and nulls read back, and values that became null.

    Nulls stay null, so the values lost are the nulls that were gained. Each side is one
    aggregate over all columns.
    """
    def nulls(df: DataFrame, name: str) -> DataFrame:
        counts = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias(name)) for c in table.columns]
        return df.agg(F.count("*").alias("n_rows"), F.array(*counts).alias("c")).select("n_rows", F.explode("c").alias("c")).select("n_rows", "c.*")

    before, after = nulls(table, "had").drop("n_rows"), nulls(published, "n_null")
    return after.join(before, "column_name").select(
        F.lit(file_name).alias("file_name"), "column_name", "n_rows", "n_null", (F.col("n_null") - F.col("had")).alias("n_lost"))

"""CSV files of any size read by many tasks, though their fields may hold line breaks.

Spark gives such a file to a single task, because a line break may or may not end a record. Here
a first pass notes for every part of a file whether it ends within quotes; from that follows
where each part's first record begins, and every task reads the records that begin in its part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_BYTES = 16 << 20
_RECORDS_AT_ONCE = 10_000
OPENING = re.compile(r'"(?<![^,\n]")')  # quotes only count at the start of a field
CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"')


def _reader(path: str):
    """Functions for tasks reading below ``path``: whether a text ends within quotes, and the whole lines that begin in a part of a file."""
    opening, closing = OPENING, CLOSING

    def ends_quoted(text: str, quoted: bool) -> bool:
        at = 0
        while found := closing.match(text, at) if quoted else opening.search(text, at):
            at, quoted = found.end(), not quoted
        return quoted

    def line_of(file) -> bytes:
        pieces, at = [], file.tell()
        while piece := file.read(1 << 16):
            cut = piece.find(b"\n") + 1
            pieces.append(piece[:cut] if cut else piece)
            if cut:
                break
        line = b"".join(pieces)
        file.seek(at + len(line))
        return line

    def lines_from(name: str, start: int, end: int) -> Iterator[str]:
        """The lines that begin in the part, as one text, then the lines after it one by one."""
        from pyarrow import fs

        with fs.FileSystem.from_uri(path)[0].open_input_file(name) as file:
            if start:
                file.seek(start - 1)
                line_of(file)
            part = file.read(end - file.tell()) if file.tell() < end else b""
            if part and not part.endswith(b"\n"):
                part += line_of(file)
            yield part.decode("utf-8", "replace")
            while part and (line := line_of(file)):
                yield line.decode("utf-8", "replace")

    return ends_quoted, lines_from


def csv_records(spark: SparkSession, path: str, part_bytes: int = PART_BYTES) -> DataFrame | None:
    """The text of every ``record`` of a CSV file, or of a folder of them, without the header lines.

    None if the files are compressed or in a file system that Arrow doesn't know.
    """
    from pyarrow import fs

    try:
        filesystem, name = fs.FileSystem.from_uri(path)
    except Exception:  # a scheme Arrow does not know
        return None
    whole = filesystem.get_file_info(name)
    found = [whole] if whole.is_file else filesystem.get_file_info(fs.FileSelector(name))
    files = sorted((f.path, f.size) for f in found if f.is_file and not f.base_name.startswith(("_", ".")))
    if not files or any(f.endswith((".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate", ".xz")) for f, _ in files):
        return None
    parts = [(f, at, min(at + part_bytes, size)) for f, size in files for at in range(0, size, part_bytes)]
    ends_quoted, lines_from = _reader(path)

    def ends(batches):
        import pyarrow as pa

        for batch in batches:
            for k in batch["id"].to_pylist():
                text = next(lines_from(*parts[k]))
                yield pa.RecordBatch.from_pydict({"id": [k], "plain": [ends_quoted(text, False)], "quoted": [ends_quoted(text, True)]})

    tasks = spark.range(0, len(parts), 1, max(len(parts), 1))
    after = {r.id: r for r in tasks.mapInArrow(ends, "id long, plain boolean, quoted boolean").collect()}
    begins, quoted = [], False
    for k, (_, start, _) in enumerate(parts):
        quoted = quoted and start > 0
        begins.append(quoted)
        quoted = after[k].quoted if quoted else after[k].plain

    def records(batches):
        import pyarrow as pa

        for batch in batches:
            for k in batch["id"].to_pylist():
                quoted, held, out, skip = begins[k], [], [], begins[k] or parts[k][1] == 0
                for number, text in enumerate(lines_from(*parts[k])):
                    if number and not held:
                        break  # the record that was open at the end of the part is whole
                    for line in text.removesuffix("\n").split("\n"):
                        quoted = ends_quoted(line, quoted) if '"' in line else quoted
                        held.append(line)
                        if quoted:
                            continue
                        record, held = "\n".join(held).removesuffix("\r"), []
                        if skip:  # a header, or the end of a record that began before
                            skip = False
                        elif record:
                            out.append(record)
                        if len(out) == _RECORDS_AT_ONCE:
                            yield pa.RecordBatch.from_pydict({"record": out})
                            out = []
                    if number == 0 and skip:
                        held = []  # the whole part lies within a record that began before
                if held and not skip:
                    out.append("\n".join(held))
                yield pa.RecordBatch.from_pydict({"record": pa.array(out, pa.string())})

    return tasks.mapInArrow(records, "record string")


def read_csv_texts(spark: SparkSession, path: str, columns: list[str], options: dict[str, str]) -> DataFrame:
    """The fields of CSV files as text, named ``columns``."""
    fields = ", ".join(f"`{c}` string" for c in columns)
    records = csv_records(spark, path)
    if records is None:
        return spark.read.schema(fields).options(**options).csv(path)
    return records.select(F.from_csv("record", fields, options).alias("r")).select("r.*")

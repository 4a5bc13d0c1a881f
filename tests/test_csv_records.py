"""CSV files read in parts; all texts are made up for the test."""

import pytest

from scoreline.sources import csv_records as R

RECORDS = ["1,plain", '2,"a, b"', '3,"two\nlines"', '4,"say ""NA""\n,""\n"""', '5,5" disk', '6,"\n\n\n\n\n\n\n\n\n\n\n\n\n\n"', "7,Ünï 数据", '8,"",x', '9,"""a\r\nb"', "10,"]


@pytest.mark.parametrize("part_bytes", [1, 7, 20, 64, 10_000])
@pytest.mark.parametrize("last", ["", "\n"])
def test_parts_of_a_file_give_every_record_once(spark, tmp_path, part_bytes, last):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_bytes(("\n".join(['id,"te\nxt"', *RECORDS]) + last).encode())
    read = R.csv_records(spark, str(tmp_path), part_bytes)
    assert read.rdd.getNumPartitions() >= 100 / part_bytes
    assert sorted(r.record for r in read.collect()) == sorted(2 * RECORDS)

"""Published CSV files read back by Spark and by Python's csv module; the rows are made up for the test."""

import csv
import datetime as dt
import os
from scoreline.sources import release as P
from scoreline.sources import tables as S

TEXTS = ["NA", "", None, "na", " NA ", "NA-WNA", 'say "NA"', '"', "a,b", "two\nlines", "two\r\nlines\r", "  blanks ", "Ünï 数据", "\\", 'x\\"y', "#x", "\t"]


def test_fields_survive_but_for_null_marks(spark, tmp_path):
    stamp = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    rows = [(2**40 + k, t, dt.date(2019, 1, 7) if k % 2 else None, k, t, None if k == 3 else -k, stamp) for k, t in enumerate(TEXTS)] * 2
    table = spark.createDataFrame(rows, S.QUIZ_RESULTS_SCHEMA).repartition(3)
    path = f"{tmp_path}/out/quiz-results.csv"
    P.write_one_csv(table, path)
    back = P.read_published_csv(spark, path, S.QUIZ_RESULTS_SCHEMA)
    want = [tuple(None if v in ("NA", "") else v for v in r) for r in rows]
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, want))
    with open(path, newline="", encoding="utf-8") as file:
        header, *plain = csv.reader(file)
    assert header == table.columns and sorted(r[4] for r in plain) == sorted(r[4] or "" for r in rows)
    lost = {r.column_name: tuple(r)[2:] for r in P.lost_values(table, back, "x").collect()}
    assert lost == {"venue_id": (34, 0, 0), "quiz_week": (34, 6, 4), "quiz_date": (34, 18, 0), "placing": (34, 0, 0), "team": (34, 6, 4),
                    "score": (34, 2, 0), "updated_at": (34, 0, 0)}

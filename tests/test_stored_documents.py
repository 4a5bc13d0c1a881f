"""Odd stored documents, pages and versions; all input is made up for the tests."""

import datetime as dt

from scoreline.functions import columns as C
from scoreline.operators import html_digest as H
from scoreline.operators import roster as V
from scoreline.sources import tables as S
from scoreline.streaming import roster_stream

WEEK = '{"meta": {"quiz_date": "2025-03-12"}, "results": [{"placing": 1, "team": "Owls", "score": 64}, 7]}'


def docs(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "venue_id bigint, doc string")


def test_blank_lines_around_an_empty_document(spark):
    got = docs(spark, "{}\n", "\t[] \r\n", '{"a": 1}', None).select(C.is_empty_doc("doc").alias("e")).collect()
    assert [r.e for r in got] == [True, True, False, None]


def test_address_needs_a_comma_and_a_blank(spark):
    def parts(text):
        return spark.createDataFrame([(text,)], "s string").select(
            C.address_group("s", 1), C.address_group("s", 2), C.strip_address_suffix("s")).first()[:]

    assert parts("4 Mill Lane, Alder, OR 97001") == ("4 Mill Lane, Alder", "OR", "4 Mill Lane, Alder")
    broken = "4 Mill Lane,\nOR 97001"
    assert parts(broken) == (broken, broken, broken)


def test_stray_paragraph_end_keeps_the_column_open():
    link = '<a class="quizBlock-returned" data-podio="{}">v</a>'
    page = f'<p><div class="find__col find__col--list">{link.format(1)}</p>{link.format(2)}</div>'
    assert [x["podio"] for x in H.listing_links(page)] == ["1", "2"]


def test_versions_sort_by_time_and_unfinished_ones_do_not_count(spark, tmp_path):
    table = str(tmp_path / "t")
    for k in range(3):
        last = S.write_version(spark.range(k, k + 1), table)
    (tmp_path / "t" / "v=00000000000000000009").mkdir()
    assert S.latest_version(spark, table) == last
    assert S.write_version(spark.range(1), table).endswith("v=00000000000000000010")


def test_listing_runs_without_venues(spark, tmp_path):
    """The first capture lists nothing; the last capture of the second run gives the run its time."""
    link = ('<div class="find__col find__col--list"><a class="quizBlock-returned" data-podio="7" href="/v/7" data-lat="1" '
            'data-lon="2" data-title="Inn" data-address="4 Mill Lane">v</a></div>')
    rows = [(1, "2026-01-04 06:00:00", ""), (2, "2026-01-11 06:00:00", link), (3, "2026-01-11 06:30:00", "")]
    pages = spark.createDataFrame(rows, "capture_id bigint, at string, html string").selectExpr(
        "capture_id", "cast(at AS timestamp_ntz) AS run_at", "'west' AS region", "'u' AS url", "html")
    source = str(tmp_path / "pages")
    pages.repartitionByRange(3, "capture_id").write.parquet(source)
    stream = spark.readStream.schema(pages.schema).parquet(source)
    root = str(tmp_path / "state")
    start = S.empty_like(spark, S.ROSTER_SCHEMA).select(*V.ROSTER_COLUMNS)
    roster = roster_stream.upsert_listing_stream(spark, stream, start, root).collect()
    assert [(r.venue_id, r.created_at) for r in roster] == [(7, dt.datetime(2026, 1, 11, 6, 30))]
    assert len(list((tmp_path / "state" / "roster").glob("v=*"))) == 2

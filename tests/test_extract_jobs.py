"""Extraction and refresh operators over small made-up page tables."""

import datetime as dt

from pyspark.sql import functions as F

from scoreline.operators import extract as X
from scoreline.plans.common import spread_pages

CAPTURED = dt.datetime(2026, 12, 31, 12)


def table_html(rows):
    body = "".join(f"<tr><td>{p}</td><td>{t}</td><td>{s}</td></tr>" for p, t, s in rows)
    return f"<table><thead><tr><th>Place Ranking</th><th>Team Name</th><th>Score</th></tr></thead><tbody>{body}</tbody></table>"


def page_html(quizzes, last=None, broken=False):
    # made-up result page: one heading and one table per quiz, then pagination
    if broken:
        return "<html><body><h1>Error</h1><p>Please try again later</body></html>"
    parts = [f'<h3 class="quiz__title">{d}</h3>{table_html(rows)}' for d, rows in quizzes]
    pag = "" if last is None else (
        '<nav class="quiz__pag"><a>1</a><a>' + str(last) + '</a><a>Next »</a></nav>')
    return "<html><body>" + "".join(parts) + pag + "</body></html>"


def pages_frame(spark):
    q = [("March 4, 2026", [(1, "A", 90), (2, "B", "91.5")])]
    data = [
        (1, 1, page_html(q, last=5)), (1, 2, page_html(q)), (1, 3, page_html(q)),
        (1, 4, page_html([], broken=True)), (1, 5, page_html(q)),
        (2, 1, page_html([], broken=True)), (2, 2, page_html(q)),
        (3, 2, page_html(q)), (3, 3, page_html([("Mar 11, 2026", [(1, "C", "n/a")])])),
        (4, 1, page_html(q, last="last")),
    ]
    return spark.createDataFrame([(v, p, f"https://x.example/venues/{v}/?pag={p}", h, CAPTURED) for v, p, h in data],
                                 "venue_id bigint, page int, url string, html string, captured_at timestamp_ntz")


def test_prefix_stops_at_first_failing_page(spark):
    status = X.page_status(X.result_page_digests(pages_frame(spark)))
    got = sorted((r.venue_id, r.page) for r in X.page_prefix(status).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (3, 2), (3, 3), (4, 1)]
    errors = {(r.venue_id, r.page): r.error for r in status.collect()}
    assert errors[(1, 4)] == "no_tables" and errors[(1, 1)] is None


def test_listing_rows_collapse_repeated_captures(spark):
    # made-up listing page delivered twice under one capture id
    html = ('<div class="find__col find__col--list"><a class="quizBlock-returned" data-podio="12" href="h" '
            'data-lat="1.5" data-lon="n/a" data-title="T" data-address="A"></a>'
            '<a class="quizBlock-returned" data-podio="12" href="h" data-lat="" data-lon="2" data-title="T" '
            'data-address="A"></a></div>')
    run = dt.datetime(2027, 1, 3, 6)
    pages = spark.createDataFrame([(7, run, "AZ", "u", html), (7, run, "AZ", "u", html)],
                                  "capture_id bigint, run_at timestamp_ntz, region string, url string, html string")
    rows = sorted(X.listing_venues(pages).collect(), key=lambda r: r.position)
    assert [(r.position, r.venue_id, r.lat, r.lon) for r in rows] == [(1, 12, 1.5, None), (2, 12, None, 2.0)]


def _python_evals(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("ArrowEvalPython")


def test_pages_are_parsed_once_per_plan(spark):
    pages = pages_frame(spark).repartition(4)
    digests = X.result_page_digests(pages)
    # filters on the parse result must stay above the parse, not be copied below it
    assert _python_evals(X.raw_result_rows(digests)) == 1
    assert _python_evals(X.clean_result_rows(X.raw_result_rows(digests))) == 1
    assert _python_evals(X.page_status(digests).where(~F.col("ok"))) == 1


def test_pages_that_gave_nothing_are_listed_with_the_reason(spark):
    # Made-up pages.
    stamp = dt.datetime(2026, 3, 1)
    listing = '<div class="find__col find__col--list"><a class="quizBlock-returned" data-podio="5" href="x">v</a></div>'
    frames = [spark.createDataFrame([(u, stamp, h) for u, h in rows], f"url string, {at} timestamp_ntz, html string") for at, rows in (
        ("run_at", [("good", listing), ("bare", "<p>"), ("bare", "<p>")]), ("captured_at", [("closed", "")]),
        ("captured_at", [("home", "<div class='venueHero__address'>1 Road</div>"), ("gone", "<h1>Closed</h1>")]))]
    got = {(r.kind, r.url, r.error) for r in X.unusable_pages(*frames).collect()}
    assert got == {("listing", "bare", "no_links"), ("result", "closed", "no_tables"), ("venue", "gone", "no_address")}


def test_pages_read_by_one_task_are_dealt_evenly(spark):
    # as from a file with one row group: many partitions, all rows in the first
    pages = spark.range(0, 1000, 1, 1).union(spark.range(0, 0, 1, 15))
    dealt = spread_pages(spark, pages).groupBy(F.spark_partition_id()).count()
    assert dealt.agg(F.max("count")).first()[0] <= 100

"""Jobs over captured result pages and the consolidated results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import extract as X
from scoreline.operators import history as H
from scoreline.operators import joins as J
from scoreline.operators import leaderboard as L
from scoreline.operators import merge as M
from scoreline.operators import quality as Q
from scoreline.operators import recovery as RC
from scoreline.operators import refresh as R
from scoreline.operators import roster as V
from scoreline.operators import standings as T
from scoreline.operators import strength as TS
from scoreline.plans import results_store as RS
from scoreline.plans.common import AS_OF, SQL_DEDUPE, SQL_WEEK, VENUE_BASE_URL, pages, spread_pages, table
from scoreline.session import fresh_dir
from scoreline.sources import files as FS
from scoreline.sources import tables as S

RESULT_PAGE_COLUMNS = ("venue_id", "page", "captured_at", "html")


def _digests(spark: SparkSession, base: str, where=None) -> DataFrame:
    return X.result_page_digests(pages(spark, base, "result_pages", RESULT_PAGE_COLUMNS, where))


def _digests_to_read(spark: SparkSession, base: str, actions: DataFrame) -> DataFrame:
    """Digests of just the pages the refresh reads: venues being re-read, up to their cap.

    The per-venue limits are a size-checked broadcast, so pages of skipped venues and
    pages beyond the look-back are dropped at the scan and never parsed.
    """
    limits = actions.where(F.col("action").isin("scrape_all", "scrape_lookback")).select("venue_id", "max_pages")
    raw = J.restrict_to(table(spark, base, "result_pages").select(*RESULT_PAGE_COLUMNS), limits, "venue_id", "inner")
    raw = raw.where(F.col("max_pages").isNull() | (F.col("page") <= F.col("max_pages"))).drop("max_pages")
    return X.result_page_digests(spread_pages(spark, raw))


# ---------------------------------------------------------------- page extraction

def result_table_extract(spark: SparkSession, base: str) -> DataFrame:
    """Raw leaderboard cells of every result table, paired with its date by position."""
    return X.raw_result_rows(_digests(spark, base), keep=())


def clean_extracted_results(spark: SparkSession, base: str) -> DataFrame:
    """Typed result rows from the extracted cells."""
    return X.clean_result_rows(X.raw_result_rows(_digests(spark, base), keep=()))


def page_extract_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per captured page: whether extraction succeeded and, if not, why.

    The rows of the pages that could be read are written to ``results``, and this table to
    ``errors``, side by side in a folder of this run.
    """
    digests = _digests(spark, base).checkpoint()
    root = fresh_dir(spark, "page-extract")
    X.clean_result_rows(X.raw_result_rows(digests, keep=())).write.parquet(f"{root}/results")
    X.page_status(digests).write.parquet(f"{root}/errors")
    return spark.read.parquet(f"{root}/errors")


def unusable_captures(spark: SparkSession, base: str) -> DataFrame:
    """Captured pages of every kind that gave nothing, with the reason, to capture again or to look into."""
    return X.unusable_pages(*(pages(spark, base, name) for name in ("listing_pages", "result_pages", "venue_pages")))


def result_page_last_page(spark: SparkSession, base: str) -> DataFrame:
    return X.last_page(_digests(spark, base))


def result_page_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Pages before each venue's first failing page.

    The page status is read twice (first failure per venue, then the pages before it),
    so the few status columns are checkpointed and the pages are parsed once.
    """
    status = X.page_status(_digests(spark, base)).checkpoint()
    return X.page_prefix(status).select("venue_id", "page")


def page_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    return Q.page_quality(_digests(spark, base))


def result_page_cap(spark: SparkSession, base: str, lookback_pages: int = R.LOOKBACK_PAGES) -> DataFrame:
    """Pages to read per venue; only first pages are parsed, page numbers come from the scan."""
    results = table(spark, base, "quiz_results").select("venue_id")
    # read twice inside the cap (known venues and page counts), so parsed once and kept
    first_pages = _digests(spark, base, where=F.col("page") == 1).select("venue_id", "page", "pagination").checkpoint()
    captured = table(spark, base, "result_pages").select("venue_id", "page")
    return R.page_cap(first_pages, captured, results, lookback_pages)


def capture_plan(spark: SparkSession, base: str, lookback_pages: int = R.LOOKBACK_PAGES) -> DataFrame:
    """Result-page URLs to capture next for every active venue."""
    active = V.active_ids(table(spark, base, "venue_roster"))
    results = table(spark, base, "quiz_results").select("venue_id")
    # read twice inside the cap (known venues and page counts), so parsed once and kept
    first_pages = _digests(spark, base, where=F.col("page") == 1).select("venue_id", "page", "pagination").checkpoint()
    return R.capture_plan(active, results, first_pages, VENUE_BASE_URL, lookback_pages)


def _new_rows(spark: SparkSession, base: str) -> DataFrame:
    """New rows from captured pages, parsed once.

    The digests are checkpointed because the prefix rule reads them twice (first
    failing page per venue, then the pages before it); the extracted rows are
    checkpointed because the merge reads them twice (refreshed ids and the union).
    """
    return R.new_result_rows(_digests(spark, base).checkpoint()).checkpoint()


# ---------------------------------------------------------------- consolidated results

def first_write_wins_merge(spark: SparkSession, base: str) -> DataFrame:
    return M.first_write_wins(table(spark, base, "quiz_results"))


FIRST_WRITE_WINS_MERGE_SQL = """
SELECT q.* FROM quiz_results q
JOIN (SELECT venue_id, quiz_date, min(updated_at) AS f FROM quiz_results GROUP BY venue_id, quiz_date) m
  ON q.venue_id = m.venue_id AND q.quiz_date IS NOT DISTINCT FROM m.quiz_date
WHERE q.updated_at = m.f OR m.f IS NULL
"""


def replace_by_venue(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Refresh the consolidated table; only venues with new rows are rewritten.

    ``store`` is the venue-partitioned store kept between runs. The merged rows of the
    refreshed venues overwrite just their partitions, so a rerun with the same inputs rewrites
    the same partitions with the same rows; the same capture is not taken twice. Without a
    store, a fresh one is made from the flat quiz_results table, each venue written once,
    already merged. Returns the whole store.
    """
    new = _new_rows(spark, base)
    if store is None:
        store = fresh_dir(spark, "quiz_results_store")
        RS.create_store(M.replace_by_venue(table(spark, base, "quiz_results"), new), store)
    else:
        RS.merge_into_store(spark, store, new, once=True)
    return RS.read_store(spark, store)


def results_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the consolidated results from every copy that is still there, and write them anew.

    The copies are the stored table, the per-venue documents and the captured pages.
    """
    stored, documents, captured = (S.read_if_kept(spark, base, n) for n in ("quiz_results", "result_docs", "result_pages"))
    if captured is not None:
        digests = X.result_page_digests(spread_pages(spark, captured.select(*RESULT_PAGE_COLUMNS)))
        captured = (X.clean_result_rows(X.raw_result_rows(digests), keep=("captured_at",))
                    .withColumnRenamed("captured_at", "updated_at").checkpoint())
    rebuilt = RC.recover({"table": stored, "documents": None if documents is None else L.flatten_documents(L.venue_docs(documents)),
                          "pages": captured})
    path = fresh_dir(spark, "recovered_results")
    rebuilt.write.parquet(path)
    return spark.read.parquet(path)


def append_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The original job's refresh: stored rows plus refreshed venues' merged rows."""
    return M.append_refresh(table(spark, base, "quiz_results"), _new_rows(spark, base))


def refresh_log(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Status rows of one refresh, appended to a log folder and read back."""
    roster = table(spark, base, "venue_roster")
    results = table(spark, base, "quiz_results")
    state = R.store_state(V.active_ids(roster), table(spark, base, "result_docs"),
                          results.select("venue_id", "updated_at"))
    actions = R.refresh_action(state, as_of).checkpoint()
    digests = _digests_to_read(spark, base, actions).checkpoint()
    log = R.refresh_log(actions, digests, results.select("venue_id", "quiz_date"), as_of)
    path = fresh_dir(spark, "refresh_log")
    log.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def quiz_results_refresh(spark: SparkSession, base: str, as_of: str = AS_OF,
                         store: str | None = None) -> DataFrame:
    """The whole weekly refresh in one plan over all venues.

    refresh_action picks the venues to re-read and how many pages; their captured
    pages before the first failure are extracted, cleaned and merged first-write-wins
    into the stored rows of those venues only. One status row per venue is appended to
    the refresh log, the consolidated store is rewritten for touched venues only, and
    their week documents are written one per venue. ``store`` is the venue-partitioned
    store kept between runs; without one, a fresh store is made from the flat
    quiz_results table, each venue written once, already merged. Returns the consolidated table.
    """
    root = fresh_dir(spark, "weekly_refresh")
    stored = table(spark, base, "quiz_results") if store is None else RS.read_store(spark, store)
    roster = table(spark, base, "venue_roster")
    state = R.store_state(V.active_ids(roster), table(spark, base, "result_docs"),
                          stored.select("venue_id", "updated_at"))
    actions = R.refresh_action(state, as_of).checkpoint()
    digests = _digests_to_read(spark, base, actions).checkpoint()
    scraping = actions.where(F.col("action").isin("scrape_all", "scrape_lookback"))
    new = R.new_result_rows(digests, scraping.select("venue_id", "max_pages")).checkpoint()
    # The log compares new rows with the dates stored before this refresh, so it is
    # written before the store's partitions are replaced.
    log = R.refresh_log(actions, digests, stored.select("venue_id", "quiz_date"), as_of)
    log.write.mode("append").parquet(f"{root}/refresh_log")
    if store is None:
        store = f"{root}/quiz_results"
        # Kept in few files, as the documents would otherwise be made from a file per venue.
        M.replace_by_venue(stored, new).write.parquet(f"{root}/merged")
        merged = spark.read.parquet(f"{root}/merged")
        RS.create_store(merged, store)
        merged = J.restrict_to(merged, M.refreshed_ids(new), "venue_id")
    else:
        merged = RS.merge_into_store(spark, store, new, once=True)
    FS.write_documents(L.venue_documents(merged), f"{root}/venue_quiz_results")
    return RS.read_store(spark, store)


# ---------------------------------------------------------------- statistics and reports

def week_meta(spark: SparkSession, base: str) -> DataFrame:
    return L.week_meta(table(spark, base, "quiz_results"))


WEEK_META_SQL = f"""
WITH r AS (SELECT *, {SQL_WEEK} AS wk FROM quiz_results)
SELECT venue_id, wk AS quiz_week, min(quiz_date) AS quiz_date, min(updated_at) AS updated_at,
       count(score) > 0 AS has_scores, count(*) AS n_teams,
       CAST(max(score) AS DOUBLE) AS max_score, CAST(min(score) AS DOUBLE) AS min_score,
       list_sort(list(score) FILTER (WHERE score IS NOT NULL), 'DESC')[3] AS third_score
FROM r GROUP BY venue_id, wk
"""


def nest_venue_weeks(spark: SparkSession, base: str) -> DataFrame:
    return L.nest_weeks(table(spark, base, "quiz_results"))


def weeks_with_two_dates(spark: SparkSession, base: str) -> DataFrame:
    return Q.weeks_with_two_dates(table(spark, base, "quiz_results"))


WEEKS_WITH_TWO_DATES_SQL = f"""
SELECT venue_id, {SQL_WEEK} AS quiz_week, count(DISTINCT quiz_date) AS n_dates,
       min(quiz_date) AS first_date, max(quiz_date) AS last_date, count(*) AS n_rows
FROM quiz_results WHERE quiz_date IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT quiz_date) >= 2
"""


def consolidated_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return Q.consolidated_duplicates(table(spark, base, "quiz_results"))


CONSOLIDATED_DUPLICATES_SQL = """
WITH d AS (SELECT venue_id, quiz_week, quiz_date, "placing", team, score, updated_at, count(*) AS k
           FROM quiz_results GROUP BY ALL)
SELECT venue_id, sum(k)::BIGINT AS n_rows, count(*) AS n_distinct, (sum(k) - count(*))::BIGINT AS n_repeated
FROM d GROUP BY venue_id HAVING sum(k) - count(*) > 0
"""


def late_capture_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return Q.late_capture_conflicts(table(spark, base, "quiz_results"))


LATE_CAPTURE_CONFLICTS_SQL = """
WITH c AS (
  SELECT venue_id, quiz_date, updated_at, count(*) AS n,
         string_agg(coalesce('v' || CAST("placing" AS VARCHAR), 'n') || chr(31) || coalesce('v' || team, 'n')
                    || chr(31) || coalesce('v' || CAST(score AS VARCHAR), 'n'), chr(30)
                    ORDER BY "placing" NULLS FIRST, team NULLS FIRST, score NULLS FIRST) AS content
  FROM quiz_results WHERE quiz_date IS NOT NULL AND updated_at IS NOT NULL
  GROUP BY venue_id, quiz_date, updated_at)
SELECT venue_id, quiz_date, min(updated_at) AS first_at, max(updated_at) AS last_at,
       count(*) AS n_captures, arg_min(n, updated_at)::BIGINT AS n_first,
       (sum(n) - arg_min(n, updated_at))::BIGINT AS n_later, count(DISTINCT content) > 1 AS differs
FROM c GROUP BY venue_id, quiz_date HAVING count(*) >= 2
"""


def team_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Quality report: per venue, team names written in more than one case/blank form."""
    return Q.team_name_variants(table(spark, base, "quiz_results"))


TEAM_NAME_VARIANTS_SQL = """
WITH d AS (
  SELECT venue_id, trim(lower(regexp_replace(team, '[ \\t\\n\\r\\f]+', ' ', 'g'))) AS team_key, team,
         count(*) AS n
  FROM quiz_results WHERE team IS NOT NULL GROUP BY ALL)
SELECT venue_id, team_key, count(*) AS n_variants, sum(n)::BIGINT AS n_rows, list_sort(list(team)) AS variants
FROM d GROUP BY venue_id, team_key HAVING count(*) >= 2
"""


def week_key_modes(spark: SparkSession, base: str) -> DataFrame:
    return Q.week_key_modes(table(spark, base, "quiz_results"))


WEEK_KEY_MODES_SQL = f"""
SELECT quiz_date, {SQL_WEEK} AS calendar_key,
       strftime(quiz_date, '%G') || '-W' || strftime(quiz_date, '%V') AS iso_key,
       {SQL_WEEK} <> strftime(quiz_date, '%G') || '-W' || strftime(quiz_date, '%V') AS differs,
       bool_or(quiz_week IS DISTINCT FROM {SQL_WEEK}) AS stored_mismatch
FROM quiz_results WHERE quiz_date IS NOT NULL GROUP BY quiz_date
"""


_SQL_DATED = f"SELECT DISTINCT * FROM ({FIRST_WRITE_WINS_MERGE_SQL}) WHERE quiz_date IS NOT NULL"


def team_season_standings(spark: SparkSession, base: str) -> DataFrame:
    """Season table of every venue: quizzes played and won, scores and standing of each team."""
    return T.season_standings(table(spark, base, "quiz_results"))


TEAM_SEASON_STANDINGS_SQL = f"""
WITH r AS ({_SQL_DATED}),
b AS (SELECT venue_id, quiz_date, min("placing") AS best FROM r GROUP BY ALL),
k AS (SELECT *, nullif(lower(trim(regexp_replace(team, '\\s+', ' ', 'g'))), '') AS team_key FROM r),
t AS (SELECT venue_id, quiz_date, team_key, min("placing") AS p, max(score) AS score
      FROM k WHERE team_key IS NOT NULL GROUP BY ALL),
s AS (SELECT venue_id, CAST(year(quiz_date) AS INTEGER) AS season, team_key, count(*) AS n_quizzes,
             count(*) FILTER (WHERE p = best) AS n_wins, max(score) AS best_score, avg(score) AS mean_score
      FROM t JOIN b USING (venue_id, quiz_date) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY venue_id, season ORDER BY n_wins DESC) AS standing FROM s
"""


def all_venues_week_ranking(spark: SparkSession, base: str) -> DataFrame:
    """How every team did in a week among the teams of all venues."""
    return T.week_ranking(table(spark, base, "quiz_results"))


ALL_VENUES_WEEK_RANKING_SQL = f"""
WITH k AS (SELECT *, nullif(lower(trim(regexp_replace(team, '\\s+', ' ', 'g'))), '') AS team_key FROM ({FIRST_WRITE_WINS_MERGE_SQL})),
t AS (SELECT CAST(date_trunc('week', quiz_date) AS DATE) AS week_start, venue_id, team_key, max(score) AS score
      FROM k WHERE quiz_date IS NOT NULL AND score IS NOT NULL AND team_key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, count(*) OVER w AS n_teams, rank() OVER (w ORDER BY score DESC) AS place, rank() OVER (w ORDER BY score) - 1 AS below
      FROM t WINDOW w AS (PARTITION BY week_start))
SELECT week_start, venue_id, team_key, score, n_teams, place, CASE WHEN n_teams > 1 THEN below / (n_teams - 1) END AS share_beaten FROM r
"""


def quiz_activity_report(spark: SparkSession, base: str) -> DataFrame:
    """How many venues, quizzes and teams there were by state and month."""
    return T.activity_report(table(spark, base, "quiz_results"), V.dedupe_keep_first(table(spark, base, "venue_roster")))


QUIZ_ACTIVITY_REPORT_SQL = f"""
WITH q AS (SELECT venue_id, quiz_date, count(*) AS n_teams FROM ({_SQL_DATED}) GROUP BY ALL),
s AS (SELECT venue_id, nullif(regexp_extract(address, ', ([A-Z]{{2}}) [0-9]+(-[0-9]{{4}})?$', 1), '') AS state FROM ({SQL_DEDUPE})),
j AS (SELECT q.venue_id, n_teams, state, CAST(date_trunc('month', quiz_date) AS DATE) AS month FROM q LEFT JOIN s ON q.venue_id = s.venue_id)
SELECT CASE grouping(state, month) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' WHEN 2 THEN 'month' ELSE 'total' END AS level, state, month,
       count(DISTINCT venue_id) AS n_venues, count(*) AS n_quizzes, sum(n_teams)::BIGINT AS n_teams, median(n_teams) AS median_teams
FROM j GROUP BY CUBE (state, month) HAVING count(*) > 0
"""


def missing_quiz_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Holes in every venue's stored weeks, and how many of them its documents or captured pages could fill."""
    captured = X.clean_result_rows(X.raw_result_rows(_digests(spark, base), keep=())).select("venue_id", "quiz_date")
    documents = L.flatten_documents(L.venue_docs(table(spark, base, "result_docs"))).select("venue_id", "quiz_date")
    return H.missing_weeks(table(spark, base, "quiz_results"), captured.union(documents))


def team_strength(spark: SparkSession, base: str) -> DataFrame:
    """Every venue's teams rated by their scores, allowing for how hard each quiz was."""
    kept = M.first_write_wins(table(spark, base, "quiz_results"))
    return TS.rate_teams(TS.team_scores(kept), fresh_dir(spark, "team-strength"))


def venue_results_page(spark: SparkSession, base: str) -> DataFrame:
    """Each venue's quizzes with week, number of teams and winners, for its page on the dashboard."""
    return T.quiz_winners(table(spark, base, "quiz_results"))


VENUE_RESULTS_PAGE_SQL = f"""
WITH r AS ({_SQL_DATED}),
b AS (SELECT venue_id, quiz_date, min("placing") AS best, count(*) AS n_teams FROM r GROUP BY ALL),
w AS (SELECT venue_id, quiz_date, list_sort(list(DISTINCT team)) AS winners
      FROM r JOIN b USING (venue_id, quiz_date) WHERE "placing" = best AND team IS NOT NULL GROUP BY ALL)
SELECT venue_id, quiz_date, {SQL_WEEK} AS quiz_week, n_teams, coalesce(winners, []) AS winners
FROM b LEFT JOIN w USING (venue_id, quiz_date)
"""


# ---------------------------------------------------------------- stores and exports

def partitioned_results_sink(spark: SparkSession, base: str) -> DataFrame:
    """Store results by venue, then replace only the venues an update touches.

    The update holds the distinct rows of every venue with an exactly repeated row.
    The overwrite replaces whole venue partitions with the update's rows, so running
    it again with the same update leaves the store as it is.
    """
    results = table(spark, base, "quiz_results").select(*M.RESULT_COLUMNS)
    store = fresh_dir(spark, "results_by_venue")
    S.write_partitioned(results, store)
    dup_venues = Q.consolidated_duplicates(results).select("venue_id")
    update = results.join(dup_venues, "venue_id", "left_semi").distinct()
    S.overwrite_partitions(update, store)
    return S.read_partitioned(spark, store, S.QUIZ_RESULTS_SCHEMA)


PARTITIONED_RESULTS_SINK_SQL = """
WITH d AS (SELECT venue_id FROM (SELECT venue_id, quiz_week, quiz_date, "placing", team, score, updated_at,
                                        count(*) AS k FROM quiz_results GROUP BY ALL)
           WHERE k > 1 GROUP BY venue_id)
SELECT DISTINCT * FROM quiz_results WHERE venue_id IN (SELECT venue_id FROM d)
UNION ALL
SELECT * FROM quiz_results WHERE venue_id NOT IN (SELECT venue_id FROM d)
"""


def load_damaged_csv(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load a results file in which some records are damaged.

    Good rows go to the table ``results`` in ``folder``, damaged records with their reason to the
    table ``damaged``; both are returned together.
    """
    rows = FS.read_damaged_csv(spark, path, S.QUIZ_RESULTS_SCHEMA).checkpoint()  # read once for both tables
    rows.where("reason is null").select(*M.RESULT_COLUMNS).write.parquet(f"{folder}/results")
    rows.where("reason is not null").select("reason", "fields").write.parquet(f"{folder}/damaged")
    good, damaged = (spark.read.parquet(f"{folder}/{name}") for name in ("results", "damaged"))
    return good.unionByName(damaged, allowMissingColumns=True)


def csv_export_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Export the consolidated results as CSV and read them back with declared types."""
    path = fresh_dir(spark, "quiz_results_csv")
    FS.write_csv(table(spark, base, "quiz_results").select(*M.RESULT_COLUMNS), path)
    return FS.read_csv(spark, path, S.QUIZ_RESULTS_SCHEMA)


CSV_EXPORT_ROUNDTRIP_SQL = """
SELECT venue_id, quiz_week, quiz_date, "placing", nullif(team, '') AS team, score, updated_at FROM quiz_results
"""

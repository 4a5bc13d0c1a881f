"""Team ratings against the exact solution of the least-squares problem."""

import os

import numpy as np
import pytest

from scoreline.operators import merge as M
from scoreline.operators import strength as TS
from scoreline.plans import results_jobs
from scoreline.session import fresh_dir
from scoreline.sources.tables import QUIZ_RESULTS_SCHEMA, read_table


def exact(scores):
    """Mean plus strength of every team, venue by venue."""
    mean, out = np.mean([r.y for r in scores]), {}
    for venue in {r.venue_id for r in scores}:
        rows = [r for r in scores if r.venue_id == venue]
        teams, quizzes = sorted({r.team_key for r in rows}), sorted({r.quiz_date for r in rows})
        x = np.zeros((len(rows), len(teams) + len(quizzes)))
        for k, r in enumerate(rows):
            x[k, [teams.index(r.team_key), len(teams) + quizzes.index(r.quiz_date)]] = 1
        found = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ (np.array([r.y for r in rows]) - mean))
        out |= {(venue, t): (sum(r.team_key == t for r in rows), mean + found[k]) for k, t in enumerate(teams)}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ratings_are_within_a_thousandth_of_the_exact_ones(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = exact(TS.team_scores(M.first_write_wins(read_table(spark, base, "quiz_results"))).collect())
    got = {(r.venue_id, r.team_key): (r.n_quizzes, r.strength) for r in results_jobs.team_strength(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and abs(got[k][1] - s) <= 1e-3 * abs(s) for k, (n, s) in want.items())


def test_one_task_rates_many_venues_and_all_tasks_a_large_one(spark, data_root, monkeypatch):
    scores = TS.team_scores(M.first_write_wins(read_table(spark, os.path.join(data_root, "sf0.001"), "quiz_results")))
    want, sizes = exact(scores.collect()), sorted(r["count"] for r in scores.groupBy("venue_id").count().collect())
    steps = []
    monkeypatch.setattr(TS, "_rate_together", lambda scores, *args, solve=TS._rate_together: steps.append(scores.count()) or solve(scores, *args))
    for limit, together in ((TS.SCORES_AT_ONCE, []), (sizes[-2], [sizes[-1]]), (0, [sum(sizes)])):
        steps.clear()
        got = {(r.venue_id, r.team_key): (r.n_quizzes, r.strength) for r in TS.rate_teams(scores, fresh_dir(spark, "strength"), at_once=limit).collect()}
        assert steps == together and got.keys() == want.keys()
        assert all(got[k][0] == n and abs(got[k][1] - s) <= 1e-3 * abs(s) for k, (n, s) in want.items())


def test_no_scores_give_no_ratings(spark):
    nothing = TS.team_scores(spark.createDataFrame([], QUIZ_RESULTS_SCHEMA))
    assert TS.rate_teams(nothing, fresh_dir(spark, "strength")).count() == 0

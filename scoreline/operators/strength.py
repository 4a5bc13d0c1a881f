"""Team ratings that allow for how hard each quiz was, by an iterative least-squares solver.

A team's best score in a quiz is taken as the overall mean plus the team's strength plus the
quiz's ease; both are pulled towards zero, so a team seen once isn't rated by that quiz alone.
The quizzes are eliminated from the equations, and conjugate gradients solve for the teams.

A venue's teams are independent of all others, so a task solves the equations of many venues at
once. Only venues with more scores than a task should hold are solved by all tasks together: there
a step is two joins over their scores, each followed by a sum that is combined before it is
shuffled, and the driver only sees a few numbers a step.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.standings import team_key

TEAM, QUIZ = ["venue_id", "team_key"], ["venue_id", "quiz_date"]
PRECISION = 2e-4  # of the mean score
MAX_STEPS = 200
SCORES_AT_ONCE = 500_000  # of one venue, or about as many of several, in one task


def team_scores(results: DataFrame) -> DataFrame:
    """The best score ``y`` of each team in each dated quiz; team names differ by more than case and blanks."""
    return (results.where("quiz_date is not null and score is not null").withColumn("team_key", team_key())
            .where("team_key is not null").groupBy(*TEAM, "quiz_date").agg(F.max("score").cast("double").alias("y")))


def rate_teams(scores: DataFrame, folder: str, precision: float = PRECISION, at_once: int = SCORES_AT_ONCE) -> DataFrame:
    """``n_quizzes`` and ``strength`` (the score to expect in an average quiz) of every team.

    ``scores`` comes from :func:`team_scores` and is written below ``folder``. The equations'
    smallest eigenvalue is at least one, so the length of the residual bounds the error: a search
    stops when it is below ``precision`` times the mean in every venue. Venues with more than
    ``at_once`` scores are solved by all tasks together.
    """
    scores = _written(scores, folder)
    mean = scores.agg(F.avg("y")).first()[0]
    if mean is None:
        return scores.select(*TEAM, F.lit(0).cast("long").alias("n_quizzes"), F.lit(0.0).alias("strength")).limit(0)
    sizes = scores.groupBy("venue_id").count().where("venue_id is not null")
    large = [r.venue_id for r in sizes.where(F.col("count") > at_once).collect()]
    is_large = F.col("venue_id").isin(large)
    groups = 2 * scores.count() // max(at_once, 1) + 1
    rated = (scores.where(F.col("venue_id").isNotNull() & ~is_large)
             .select(*TEAM, F.unix_date("quiz_date").alias("quiz_date"), "y", F.pmod(F.xxhash64("venue_id"), F.lit(groups)).alias("group"))
             .groupBy("group").applyInPandas(_venue_solver(mean, precision), "venue_id long, team_key string, n_quizzes long, strength double"))
    return rated.union(_rate_together(_written(scores.where(is_large), folder), mean, folder, precision)) if large else rated


def _written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written and read again, so that what follows doesn't depend on the tasks before it."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _venue_solver(mean: float, precision: float):
    """A function rating the teams of whole venues, given all their scores."""
    def solve(scores: pd.DataFrame) -> pd.DataFrame:
        team, quiz = (scores.groupby(key, sort=False).ngroup().to_numpy() for key in (TEAM, QUIZ))
        n, entrants, away = np.bincount(team), np.bincount(quiz), scores["y"].to_numpy() - mean

        def through_quizzes(values):
            return np.bincount(team, (np.bincount(quiz, values) / (entrants + 1))[quiz])

        a, r = np.zeros(len(n)), np.bincount(team, away) - through_quizzes(away)
        p = r / (n + 1)
        size = r @ p
        for _ in range(MAX_STEPS):
            if np.sqrt(r @ r) <= precision * abs(mean):
                break
            q = (n + 1) * p - through_quizzes(p[team])
            step = size / (p @ q)
            a, r, before = a + step * p, r - step * q, size
            size = r @ (r / (n + 1))
            p = r / (n + 1) + size / before * p
        else:
            raise RuntimeError(f"team ratings are not precise after {MAX_STEPS} steps")
        return scores.drop_duplicates(TEAM)[TEAM].assign(n_quizzes=n, strength=a + mean)

    return solve


def _rate_together(scores: DataFrame, mean: float, folder: str, precision: float) -> DataFrame:
    """The same ratings for venues too large for a task; every step is written below ``folder``."""
    def through_quizzes(entries: DataFrame, value: str) -> DataFrame:
        """Per team, the sum over its quizzes of the quiz's damped total of ``value``."""
        quiz = entries.groupBy(*QUIZ).agg((F.sum(value) / (F.count("*") + 1)).alias("ease"))
        return scores.select(*TEAM, "quiz_date").join(quiz, QUIZ).groupBy(*TEAM).agg(F.sum("ease").alias("shared"))

    away = scores.withColumn("away", F.col("y") - mean)
    teams = away.groupBy(*TEAM).agg(F.count("*").alias("n"), F.sum("away").alias("away"))
    state = teams.join(through_quizzes(away, "away"), TEAM).select(
        *TEAM, "n", F.lit(0.0).alias("a"), (F.col("away") - F.col("shared")).alias("r"))
    state = _written(state.withColumn("p", F.col("r") / (F.col("n") + 1)), folder)

    def residual() -> tuple[float, float]:
        """Its damped square over all teams, and its length in the worst venue."""
        square = F.col("r") * F.col("r")
        return (state.groupBy("venue_id").agg(F.sum(square / (F.col("n") + 1)).alias("size"), F.sqrt(F.sum(square)).alias("length"))
                .agg(F.sum("size"), F.max("length")).first())

    size, worst = residual()
    for _ in range(MAX_STEPS):
        if worst <= precision * abs(mean):
            break
        shared = through_quizzes(scores.join(state.select(*TEAM, "p"), TEAM), "p")
        state = _written(state.join(shared, TEAM).withColumn("q", (F.col("n") + 1) * F.col("p") - F.col("shared")).drop("shared"), folder)
        step = size / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"a": F.col("a") + step * F.col("p"), "r": F.col("r") - step * F.col("q")}).drop("q")
        before = size
        size, worst = residual()
        state = state.withColumn("p", F.col("r") / (F.col("n") + 1) + size / before * F.col("p"))
    else:
        raise RuntimeError(f"team ratings are not precise after {MAX_STEPS} steps")
    return state.select(*TEAM, F.col("n").alias("n_quizzes"), (F.col("a") + mean).alias("strength"))

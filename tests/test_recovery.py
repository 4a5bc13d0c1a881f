"""Rebuilding results from their copies, with each copy missing in turn."""

import os

import pytest
from scoreline.plans import results_jobs
from scoreline.session import fresh_dir
from scoreline.sources.tables import read_table


def plain_recovery(copies):
    """Winning captures found one row after the other."""
    best, out = {}, set()
    rows = [(r, rank, name) for rank, (name, rows) in enumerate(copies.items()) for r in rows]
    for r, rank, _ in rows:
        key, capture = (r.venue_id, r.quiz_date), (r.updated_at is None, str(r.updated_at), rank)
        best[key] = min(capture, best.get(key, capture))
    for r, rank, name in rows:
        if best[r.venue_id, r.quiz_date] == (r.updated_at is None, str(r.updated_at), rank):
            d = r.quiz_date
            week = d and f"{d.year}-W{d.isocalendar()[1]:02d}"
            out.add((r.venue_id, week, d, r.placing, r.team, r.score, r.updated_at, name))
    return out


def test_nothing_left_to_recover_from(spark):
    with pytest.raises(ValueError):
        results_jobs.results_recovery(spark, fresh_dir(spark, "nothing"))

"""Quality reports over small made-up result rows."""
from scoreline.plans import results_jobs as res


def test_team_name_variants_on_tables(spark, sf001):
    assert res.team_name_variants(spark, sf001).count() > 0

"""Features of a league whose teams fall into sets that never meet."""

import pytest

import league
from plain_features import match_features
from touchline.operators import features, ratings, reports
from touchline.operators.timeline import team_matches
from touchline.schema import FEATURES


@pytest.fixture
def two_circles(spark):
    """A league of two sets of teams that never meet."""
    m = league.matches(spark)
    other = m.replace({"Ash": "Fir", "Birch": "Gorse", "Cedar": "Hazel", "Elm": "Ivy", "landing/2223/L1/L1.csv": "landing/2223/L1/B.csv"})
    return m.union(other)


def test_features_of_a_league_of_two_circles(two_circles):
    expected = match_features([r.asDict() for r in two_circles.collect()], False)
    found = features.build_match_features(two_circles).collect()
    assert len(found) == len(expected) == 18 and {r["league"] for r in found} == {"L1"}
    for row in found:
        for name in FEATURES:
            assert row[name] == pytest.approx(expected[row["source_file"], row["line_no"]][name], abs=1e-9), name


JOBS = {
    "features": lambda m: features.raw_features(m)[0],
    "features, positional": lambda m: features.raw_features(m, parity=True)[0],
    "positional form": features.attach_team_features_parity,
    "points and form": features.points_and_form,
    "form against tiers": features.form_vs_tier,
}


def plan_without_broadcasts(spark, job, m):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return job(m)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_features_are_joined_where_the_matches_lie(spark, two_circles):
    plan = plan_without_broadcasts(spark, JOBS["features"], two_circles)
    assert plan.count("Exchange hashpartitioning(source_file") == 0


@pytest.mark.parametrize("name", JOBS)
def test_timelines_are_dealt_out_by_circle_alone(spark, two_circles, name):
    plan = plan_without_broadcasts(spark, JOBS[name], two_circles)
    # Neither lines nor sides of matches are dealt out again; standings are, by league, season and team.
    assert "hashpartitioning(source_file" not in plan and "venue_no" not in "".join(x for x in plan.splitlines() if "Exchange" in x)
    assert "REPARTITION_BY_COL" in plan


def test_rating_history_of_a_league_of_two_circles(spark, two_circles):
    elo, groups = ratings.elo_ratings(two_circles), ratings.team_groups(two_circles)
    columns = [*features.LINE, "home_rating", "away_rating", "home_after", "away_after"]
    played, rated = features.deal_out(two_circles, groups, features.PLAYED), features.deal_out(elo, groups, columns)
    history = lambda m, e: reports.rating_history(team_matches(m), e)
    found, expected = features.of_leagues(history(played, rated)), history(two_circles, elo)
    assert sorted(map(tuple, found.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert "hashpartitioning(source_file" not in plan_without_broadcasts(spark, lambda m: history(m, rated), played)

"""Standings, rating charts, request statistics and team lists on small hand-worked rows."""

import pytest

from touchline.operators import ratings, reports, stats
from touchline.operators.timeline import team_matches

MATCHES = "source_file string, line_no int, league string, season string, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string"


@pytest.fixture(scope="module")
def matches(spark):
    from datetime import date

    rows = [("f", 1, "L", "2022-2023", date(2022, 8, 1), "Ash", "Elm", 2, 0, "H"), ("f", 2, "L", "2022-2023", date(2022, 8, 8), "Elm", "Oak", 1, 1, "D"), ("f", 3, "L", "2022-2023", date(2022, 8, 9), "ash ", None, 0, 3, "A")]
    return spark.createDataFrame(rows, MATCHES)


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(1, "L", "Ash", "Elm", "web"), (1, "L", "Ash", "Elm", "web"), (2, "L", "Ash", "Ash", "web"), (3, "L", "ASH", "Yew", "api"), (4, "L", "Oak", "Elm", "web")]
    return spark.createDataFrame(rows, "request_id long, league string, home_team string, away_team string, channel string")


@pytest.fixture(scope="module")
def strengths(spark):
    return spark.createDataFrame([("L", "Ash", 60, "a.png"), ("L", "Elm", 50, None), ("N", "Fir", 50, None)], "league string, team string, strength int, badge_url string")


def test_league_table(matches):
    table = {r.team: (r.position, r.matches, r.wins, r.draws, r.losses, r.goal_diff, r.points) for r in reports.league_table(team_matches(matches)).collect()}
    assert table == {"Ash": (1, 1, 1, 0, 0, 2, 3), "Oak": (2, 1, 0, 1, 0, 0, 1), "Elm": (3, 2, 0, 1, 1, -2, 1), "ash ": (4, 1, 0, 0, 1, -3, 0)}


def test_rating_history(matches):
    found = {(r.team, r.match_no): r for r in reports.rating_history(team_matches(matches), ratings.elo_ratings(matches)).collect()}
    assert round(found["Ash", 1].rating, 4) == 1511.5179 and round(found["Elm", 1].change, 4) == -11.5179
    assert abs(found["Elm", 2].rating - found["Elm", 2].change - found["Elm", 1].rating) < 1e-9
    assert (found["ash ", 1].rating, found["ash ", 1].change) == (1500.0, 0.0)


def test_requests_report(requests, strengths):
    found = {r.channel: tuple(r)[2:] for r in reports.fixture_requests_report(requests, strengths).collect()}
    assert found == {"web": (3, 1, 1, 1), "api": (1, 0, 0, 1)}


def test_alias_suggestions(spark, matches, requests):
    listed = spark.createDataFrame([("L", "nobody", "Ash")], "league string, alias string, team string")
    found = {tuple(r) for r in reports.suggest_team_aliases(matches, requests, listed).collect()}
    assert found == {("L", "ASH", "Ash", 0, 1), ("L", "ash ", "Ash", 1, 0)}


def test_requested_history(matches, requests):
    timeline = team_matches(matches)
    lines = lambda df: {(r.team, r.venue, r.line_no) for r in df.collect()}
    assert lines(reports.requested_team_history(requests, timeline)) == {("Ash", "home", 1), ("Elm", "away", 1)}
    assert ("Elm", "home", 2) in lines(reports.requested_team_history(requests, timeline, either_venue=True))


def test_team_selection(matches, strengths):
    found = {(r.league, r.position): (r.team, r.badge.endswith("a.png"), r.source) for r in reports.team_selection(stats.list_teams(matches), strengths).collect()}
    assert found["L", 1] == ("Ash", True, "history") and found["N", 1] == ("Fir", False, "default") and len(found) == 5


def test_long_chain_of_opponents_is_one_group(spark):
    pairs = [("L", f"t{i:03}", f"t{i + 1:03}") for i in range(200)]
    groups = ratings.team_groups(spark.createDataFrame(pairs, "league string, home_team string, away_team string"))
    assert {r.grp for r in groups.collect()} == {"t000"} and groups.count() == 201

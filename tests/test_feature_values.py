"""All 35 features of made-up leagues against a plain version, and the feature rows of requested fixtures."""

import datetime
import random
from statistics import mean

import pytest

import league
from plain_features import match_features
from touchline.operators import features, stats
from touchline.schema import FEATURES


def _made_up_matches():
    """A league of over 100 matches and three seasons, one of two teams, and one that knows no team.

    Some matches have no date or no name of one side, several fall on one day.
    """
    rng = random.Random(11)
    out = []

    def play(name, seasons, games, teams):
        for season in seasons:
            for line in range(1, games + 1):
                home, away = rng.sample(teams, 2)
                hg, ag = rng.choice([0, 0, 1, 1, 2, 3]), rng.choice([0, 0, 1, 1, 2])
                day = None if rng.random() < 0.04 else datetime.date(season, 8, 1) + datetime.timedelta(days=line // 3)
                out.append((
                    f"landing/{season % 100}{season % 100 + 1}/{name}/{name}.csv", line, len(out), datetime.datetime(2025, 7, 1), name,
                    f"{season}-{season + 1}", day, home, away, hg, ag, "H" if hg > ag else "A" if hg < ag else "D",
                ))

    play("L1", (2020, 2021, 2022), 40, ["Ash", "Birch", "Cedar", "Elm", "Fir", "Gorse", None])
    play("L2", (2022,), 7, ["Hazel", "Ivy"])
    play("L3", (2022,), 2, [None, None])
    return out


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(_made_up_matches(), league.SCHEMA).repartition(5)


@pytest.mark.parametrize("positional", [False, True], ids=["leak-free", "positional"])
def test_every_feature_equals_the_plain_version(made_up, positional):
    expected = match_features([r.asDict() for r in made_up.collect()], positional)
    found = {(r["source_file"], r["line_no"]): r for r in features.build_match_features(made_up, positional).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        for name in FEATURES:
            assert row[name] == pytest.approx(expected[key][name], abs=1e-9), (key, name)


@pytest.fixture(scope="module")
def nine(spark):
    """The nine-match league and its features, as a table and as plain rows."""
    m = league.matches(spark)
    f = features.build_match_features(m).checkpoint()
    return m, f, f.collect()


def test_team_venue_profile_and_league_means(nine):
    _, f, rows = nine
    profile = {(r["team"], r["venue"]): r for r in features.team_venue_profile(f).collect()}
    assert len(profile) == 8
    ash = [r for r in rows if r["home_team"] == "Ash"]
    assert profile["Ash", "home"]["matches"] == len(ash) == 3
    for c in ("rating", "form", "streak", "avg_for", "avg_against"):
        assert profile["Ash", "home"][c] == pytest.approx(mean(r[f"home_{c}"] for r in ash))
    means = features.league_feature_means(f).collect()
    assert len(means) == 1
    assert all(means[0][c] == pytest.approx(mean(r[c] for r in rows)) for c in FEATURES)


def test_pair_summary_uses_reversed_fixtures(nine):
    pairs = {(r["home_team"], r["away_team"]): r for r in stats.pair_summary(nine[0]).collect()}
    cols = ("meetings", "home_rate", "draw_rate", "away_rate", "avg_goals", "source")
    assert tuple(pairs["Ash", "Birch"][c] for c in cols) == (2, 1.0, 0.0, 0.0, 3.0, "direct")
    assert tuple(pairs["Birch", "Ash"][c] for c in cols) == (1, 1.0, 0.0, 0.0, 1.0, "direct")
    assert tuple(pairs["Ash", "Cedar"][c] for c in cols) == (1, 1.0, 0.0, 0.0, 1.0, "reversed")
    exact = {(r["home_team"], r["away_team"]) for r in stats.pair_summary_parity(nine[0]).collect()}
    assert ("Ash", "Cedar") not in exact and len(exact) == 8 and len(pairs) == 12


def test_outcome_distribution(nine):
    found = {r["result"]: (r["matches"], r["share"]) for r in stats.outcome_distribution(nine[0]).collect()}
    assert found == {"H": (4, pytest.approx(4 / 9)), "D": (2, pytest.approx(2 / 9)), "A": (3, pytest.approx(3 / 9))}


def test_features_of_requested_fixtures(spark, nine):
    m, f, rows = nine
    asked = [(1, "L1", "Ash", "Cedar"), (2, "L1", "Oak", "Elm"), (3, "L9", "Ash", "Elm")]
    fixtures = spark.createDataFrame(asked, "request_id long, league string, home_team string, away_team string")
    got = {r["request_id"]: r for r in features.fixture_features(fixtures, f, m).collect()}
    usual = {c: mean(r[c] for r in rows) for c in FEATURES}
    at = lambda venue, team, c: mean(r[f"{venue}_{c}"] for r in rows if r[f"{venue}_team"] == team)

    ash = usual | {f"home_{c}": at("home", "Ash", c) for c in ("rating", "form", "streak", "avg_for", "avg_against")}
    ash |= {f"away_{c}": at("away", "Cedar", c) for c in ("rating", "form", "streak", "avg_for", "avg_against")}
    # Ash never met Cedar at home: its one win there counts.  Ash drew one of three home games, Cedar none away.
    ash |= {"h2h_home_rate": 1, "h2h_draw_rate": 0, "h2h_away_rate": 0, "h2h_avg_goals": 1, "draw_likelihood": (1 / 3 + 0.23) / 2}
    elm = usual | {f"away_{c}": at("away", "Elm", c) for c in ("rating", "form", "streak", "avg_for", "avg_against")}
    elm |= {"draw_likelihood": (0.23 + 2 / 3) / 2}
    for number, expected in ((1, ash), (2, elm)):
        expected["rating_diff"] = expected["home_rating"] - expected["away_rating"]
        expected["form_diff"] = expected["home_form"] - expected["away_form"]
        expected["closely_matched"] = float(abs(expected["rating_diff"]) < 50)
        expected["similar_form"] = float(abs(expected["form_diff"]) < 3)
        assert all(got[number][c] == pytest.approx(expected[c]) for c in FEATURES), number
    assert got[3]["home_ppg"] is None and got[3]["draw_likelihood"] == pytest.approx(0.23)

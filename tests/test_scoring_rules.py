"""Lookups, routing, overrides and texts of scored fixtures, with hand-worked values."""

import pytest

from touchline.operators import scoring
from touchline.schema import PLACEHOLDER_BADGE

STRENGTHS = [("L1", "Ash", 95, "ash.png"), ("L1", "Elm", 45, None), ("L2", "Ash", 60, None)]
ASKED = [
    (1, "L1", "Ash", "Elm"),
    (2, "L1", "Elm", "Ash"),
    (3, "L2", "Ash", "elm"),
    (4, "L1", "ash", "Ash "),
]


@pytest.fixture(scope="module")
def fixtures(spark):
    strengths = spark.createDataFrame(STRENGTHS, "league string, team string, strength int, badge_url string")
    asked = spark.createDataFrame(ASKED, "request_id long, league string, home_team string, away_team string")
    return scoring.team_attributes(asked, strengths)


def _by_id(df):
    return {r["request_id"]: r for r in df.collect()}


def test_attributes_match_names_exactly(fixtures):
    cols = ("home_strength", "away_strength", "home_badge", "away_badge", "known_home", "known_away")
    found = {k: tuple(r[c] for c in cols) for k, r in _by_id(fixtures).items()}
    none = PLACEHOLDER_BADGE
    assert found == {
        1: (95, 45, "ash.png", none, True, True),
        2: (45, 95, none, "ash.png", True, True),
        3: (60, 50, none, none, True, False),
        4: (50, 50, none, none, False, False),
    }


def test_strength_features(fixtures):
    row = _by_id(scoring.strength_features(fixtures))[1]
    expected = {
        "home_ppg": 0, "away_ppg": 0, "home_rating": 1590, "away_rating": 1490, "rating_diff": 100,
        "home_form": 9.5, "away_form": 4.5, "form_diff": 5, "draw_likelihood": 0.1, "closely_matched": 0, "similar_form": 0,
        "home_avg_for": 1.95, "home_avg_against": 13 / 15, "away_avg_for": 1.25, "away_avg_against": 1.4,
        "home_goal_diff": 19.5 - 26 / 3, "away_goal_diff": -1.5,
        "h2h_home_rate": 95 / 140 + 0.1, "h2h_away_rate": 45 / 140 - 0.1, "h2h_draw_rate": 0.2, "h2h_avg_goals": 2.5,
        "home_streak": 4, "away_streak": 1, "home_advantage": 1.5, "home_last_win": 1, "away_last_win": 1,
        "home_ewm_form": 10.45, "away_ewm_form": 4.95, "home_vs_top": 3.8, "home_vs_bottom": 4.75,
        "away_vs_top": 1.5, "away_vs_bottom": 1.8, "home_momentum": 95 / 300, "away_momentum": 0.15, "momentum_diff": 1 / 6,
    }
    selected = scoring.select_features(scoring.strength_features(fixtures), ["request_id"])
    assert set(selected.columns) == {"request_id", *expected}
    assert {c: row[c] for c in expected} == pytest.approx(expected)


def test_model_names_are_matched_exactly(spark):
    names = ["random_forest", "xgboost", "ensemble", "gradient_boosting", None, "", "XGBoost", " ensemble", "neural"]
    asked = spark.createDataFrame(list(enumerate(names)), "request_id long, model_type string")
    usual = {0: "RandomForest", 1: "XGBoost", 2: "BalancedEnsemble"}
    found = {k: r["model_used"] for k, r in _by_id(scoring.route_models(asked)).items()}
    assert found == {k: usual.get(k, "GradientBoosting") for k in range(len(names))}
    # A tree model that is missing gives way to gradient boosting, a missing ensemble to the strength model.
    few = {k: r["resolved"] for k, r in _by_id(scoring.route_models(asked, ["xgboost", "gradient_boosting"])).items()}
    assert few == {k: {1: "xgboost", 2: "fallback"}.get(k, "gradient_boosting") for k in range(len(names))}
    assert {r["resolved"] for r in scoring.route_models(asked, []).collect()} == {"fallback"}


def test_overrides_are_mirrored_and_a_direct_one_wins(spark, fixtures):
    fixed = "league string, home_team string, away_team string, p_home double, p_draw double, p_away double"
    p = scoring.strength_prior(fixtures)
    probabilities = lambda df: {k: (r["p_home"], r["p_draw"], r["p_away"], r["prediction"], r["overridden"]) for k, r in _by_id(df).items()}
    one = probabilities(scoring.apply_overrides(p, spark.createDataFrame([("L1", "Ash", "Elm", 0.2, 0.3, 0.5)], fixed)))
    assert one[1] == (0.2, 0.3, 0.5, "A", True) and one[2] == (0.5, 0.3, 0.2, "H", True)
    assert one[3][-1] is False and one[3][0] == pytest.approx(_by_id(p)[3]["p_home"])
    both = spark.createDataFrame([("L1", "Ash", "Elm", 0.2, 0.3, 0.5), ("L1", "Elm", "Ash", 0.4, 0.4, 0.2)], fixed)
    assert probabilities(scoring.apply_overrides(p, both))[2] == (0.4, 0.4, 0.2, "H", True)


def test_explanations(spark, fixtures):
    from pyspark.sql import functions as F

    explained = scoring.explain_predictions(scoring.strength_features(scoring.strength_prior(fixtures)), F.lit("GradientBoosting"))
    row = _by_id(explained)[1]
    assert (row["outcome"], row["home_pct"], row["draw_pct"], row["away_pct"]) == ("Ash", "51.8%", "26.0%", "22.2%")
    assert row["confidence"] == pytest.approx(0.518)
    texts = {
        "rating_difference": "Rating difference: 100.0 (positive favors home team)",
        "form_comparison": "Form: Ash 9.5 vs Elm 4.5",
        "prediction_confidence": "Confidence: 51.8%",
        "model_used": "Prediction made using GradientBoosting model",
    }
    assert row["key_factors"] == texts
    lines = scoring.key_factor_rows(explained).where("request_id = 1").collect()
    assert {(r["factor"], r["label"], r["value"]) for r in lines} == {(k, k.replace("_", " "), v) for k, v in texts.items()}


def test_all_fixtures_of_each_league(spark):
    strengths = spark.createDataFrame(STRENGTHS + [("L1", "Oak", 50, None), STRENGTHS[0]], "league string, team string, strength int, badge_url string")
    found = scoring.all_fixtures(strengths).collect()
    assert sorted((r["league"], r["home_team"], r["away_team"]) for r in found) == [
        ("L1", a, b) for a in ("Ash", "Elm", "Oak") for b in ("Ash", "Elm", "Oak") if a != b
    ]
    assert all(r["home_strength"] == {"Ash": 95, "Elm": 45, "Oak": 50}[r["home_team"]] for r in found)

"""Graded predictions, calibration, the market, projected tables and contradictions on small hand-worked rows."""

from datetime import date, datetime

import pytest

from touchline.operators import accuracy, reports

MATCHES = "source_file string, line_no int, league string, season string, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string"
ANSWERS = "request_id long, requested_at timestamp, league string, home_team string, away_team string, home_win_probability double, draw_probability double, away_win_probability double, prediction string"
PREDICTED = "source_file string, line_no int, result string, model string, p_home double, p_draw double, p_away double, prediction string"
S = "2025-2026"


@pytest.fixture(scope="module")
def matches(spark):
    rows = [
        ("f", 1, "L", S, date(2025, 8, 1), "Ash", "Elm", 2, 0, "H"),
        ("f", 2, "L", S, date(2025, 9, 1), "Ash", "Elm", 0, 1, "A"),
        ("f", 3, "L", S, None, "Ash", "Elm", 1, 1, "D"),
        ("f", 4, "L", S, date(2025, 9, 1), "Elm", "Oak", 1, 1, "H"),
        ("f", 5, "L", S, date(2026, 2, 1), "Oak", "Oak", 1, 1, "D"),
        ("f", 6, "L", S, date(2026, 3, 1), None, "Ash", 1, 1, "D"),
        ("f", 7, "L", "2024-2025", date(2024, 9, 1), "Yew", "Ash", 3, 0, "H"),
    ]
    return spark.createDataFrame(rows, MATCHES)


def test_answers_meet_the_first_match_from_their_day_on(spark, matches):
    asked = [(1, datetime(2025, 8, 1, 23), "Elm"), (2, datetime(2025, 8, 2), "Elm"), (3, datetime(2025, 9, 2), "Elm"), (4, datetime(2025, 8, 1), "elm"), (5, datetime(2025, 8, 1, 2), "Elm")]
    answers = spark.createDataFrame([(i, t, "L", "Ash", away, 0.5, 0.2, 0.3, "H") for i, t, away in asked], ANSWERS)
    graded = accuracy.grade_predictions(answers, matches)
    found = {r.request_id: (r.line_no, r.result, r.p_result, r.correct) for r in graded.collect()}
    none = (None,) * 4
    assert found == {1: (1, "H", 0.5, True), 5: (1, "H", 0.5, True), 2: (2, "A", 0.3, False), 3: none, 4: none}
    assert [(r.league, r.played, round(r.accuracy, 4)) for r in accuracy.graded_accuracy(graded).collect()] == [("L", 3, 0.6667)]


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [("f", 1, "H", 0.3, 0.7, 0.0, "D"), ("f", 2, "D", 0.1, 0.8, 0.1, "D"), ("f", 3, "A", 1.0, 0.0, 0.0, "H")]
    return spark.createDataFrame([(f, n, r, m, *p) for m in ("x", "y") for f, n, r, *p in rows], PREDICTED)


def test_calibration_bins(predictions):
    found = {(r.outcome, r.bin): (r.cases, round(r.mean_predicted, 9), r.observed_share) for r in accuracy.calibration_report(predictions).where("model = 'x'").collect()}
    assert found == {
        ("H", 3): (1, 0.3, 1.0), ("H", 1): (1, 0.1, 0.0), ("H", 9): (1, 1.0, 0.0), ("D", 7): (1, 0.7, 0.0), ("D", 8): (1, 0.8, 1.0), ("D", 0): (1, 0.0, 0.0),
        ("A", 0): (2, 0.0, 0.5), ("A", 1): (1, 0.1, 0.0),
    }


def test_market_is_compared_on_rows_with_odds(spark, predictions):
    odds = [("f", 1, "2.0", "4", "4.00"), ("f", 2, "1.5", "NA", "3"), ("f", 3, "1", "4", "4"), ("f", 9, "2", "4", "4")]
    lines = spark.createDataFrame(odds, "source_file string, line_no int, AvgH string, AvgD string, AvgA string")
    found = {r.model: (r.rows, r.accuracy, round(r.brier, 9)) for r in accuracy.compare_with_market(predictions, lines).collect()}
    assert found == {"market": (1, 1.0, 0.375), "x": (1, 0.0, 0.98), "y": (1, 0.0, 0.98)}


def test_projection_uses_only_what_was_known(spark, matches):
    strengths = spark.createDataFrame([("L", "Ash", 95, None), ("L", "Elm", 45, None)], "league string, team string, strength int, badge_url string")
    project = lambda m: {r.team: (r.played, r.points, r.remaining, round(r.projected_points, 4)) for r in reports.project_final_table(m, strengths, S, "2026-01-01").collect()}
    found = project(matches)
    # At 95 to 45 the home side wins with 0.518 and draws with 0.26.
    assert found["Elm"] == (3, 6, 1, round(6 + 3 * 0.222 + 0.26, 4))
    assert found["Ash"][:3] == (2, 3, 2) and found["Oak"][:3] == (1, 0, 2) and "Yew" not in found
    changed = matches.selectExpr(*(c if c != "result" else "if(match_date >= '2026-01-01' or match_date is null, 'A', result) result" for c in matches.columns))
    assert project(changed) == found


def test_contradictions(spark, matches):
    half = spark.createDataFrame([("f", 1, "3", "0"), ("f", 2, "x", None), ("f", 5, "1", "1")], "source_file string, line_no int, HTHG string, HTAG string")
    found = sorted((r.line_no, r.reason) for r in reports.contradictory_results(matches, half).collect())
    assert found == [(1, "half_time"), (2, "same_day"), (4, "same_day"), (4, "score"), (5, "same_team")]


def test_refreshed_strengths(spark, matches):
    ratings = spark.createDataFrame([("L", "Ash", 1511.5179), ("L", "Elm", 1500.0), ("L", "Oak", 1380.0), ("L", "Yew", 1700.0)], "league string, team string, rating double")
    stored = spark.createDataFrame([("L", "Ash", 95, "a.png"), ("L", "Yew", 45, None), ("N", "Fir", 50, None)], "league string, team string, strength int, badge_url string")
    found = {(r.league, r.team): (r.strength, r.previous, r.rated) for r in reports.refresh_team_strengths(matches, ratings, stored).collect()}
    assert found == {("L", "Ash"): (56, 95, True), ("L", "Elm"): (50, None, True), ("L", "Oak"): (1, None, True), ("L", "Yew"): (45, 45, False), ("N", "Fir"): (50, 50, False)}

"""Golden values of a nine-match league, and the model-free scoring rules."""

import pytest
from pyspark.sql import functions as F

import league
from touchline.operators import features, ratings, scoring, stats
from touchline.operators import timeline as TL

ELO = {
    1: (1500.0, 1500.0), 2: (1500.0, 1500.0), 3: (1495.5179, 1511.5179), 4: (1488.4821, 1504.4821),
    5: (1531.3126, 1492.2768), 6: (1500.6874, 1475.7232), 7: (1479.1685, 1525.2310),
    8: (1498.3584, 1497.2421), 9: (1511.6952, 1492.7044),
}


def test_elo_golden(spark):
    out = {r["line_no"]: (r["home_rating"], r["away_rating"]) for r in ratings.elo_ratings(league.matches(spark)).collect()}
    for k, (h, a) in ELO.items():
        assert out[k][0] == pytest.approx(h, abs=1e-4)
        assert out[k][1] == pytest.approx(a, abs=1e-4)


def test_birch_timeline(spark):
    m = league.matches(spark)
    tm = TL.team_matches(m)
    ppg = stats.season_points_per_game(tm)
    st = TL.with_tier_form(TL.with_prior_stats(TL.with_rolling_stats(TL.match_sequence(stats.opponent_tiers(tm, ppg)))))
    rows = {r["line_no"]: r for r in st.filter(F.col("team") == "Birch").collect()}
    assert [rows[i]["points"] for i in (1, 4, 6, 7, 9)] == [0, 3, 0, 3, 0]
    assert [rows[i]["form"] for i in (1, 4, 6, 7, 9)] == [0, 3, 3, 6, 6]
    assert [rows[i]["goal_diff"] for i in (1, 4, 6, 7, 9)] == [-2, 0, -1, 0, -2]
    assert [rows[i]["streak"] for i in (1, 4, 6, 7, 9)] == [0, 1, 0, 1, 0]
    assert [rows[i]["ppg"] for i in (1, 4, 6, 7, 9)] == pytest.approx([0, 0, 1.5, 1, 1.5])
    assert [rows[i]["ewm_08"] for i in (1, 4, 6)] == pytest.approx([0, 2.5, 0.4839], abs=1e-4)
    assert rows[9]["ewm_08"] == pytest.approx(0.4994, abs=1e-4)
    assert [rows[i]["vs_top"] for i in (1, 4, 6, 7, 9)] == pytest.approx([0, 0, 0, 3, 1.5])
    assert rows[1]["vs_bottom"] is None and rows[9]["vs_bottom"] is None
    assert [rows[i]["vs_bottom"] for i in (4, 6, 7)] == pytest.approx([3, 3, 3])
    assert rows[1]["momentum"] is None and rows[4]["momentum"] is None
    assert [rows[i]["momentum"] for i in (6, 7, 9)] == pytest.approx([0, 0.5, -0.2])


def test_tiers_and_cutoffs(spark):
    tm = TL.team_matches(league.matches(spark))
    tiers = {r["team"]: r for r in stats.season_tiers(stats.season_points_per_game(tm)).collect()}
    assert tiers["Ash"]["ppg"] == pytest.approx(2.0)
    assert tiers["Elm"]["ppg"] == pytest.approx(0.5)
    assert tiers["Ash"]["lower_cut"] == pytest.approx(1.193, abs=1e-9)
    assert tiers["Ash"]["upper_cut"] == pytest.approx(1.7525, abs=1e-9)
    assert {t: r["tier"] for t, r in tiers.items()} == {"Ash": "top", "Cedar": "mid", "Birch": "mid", "Elm": "bottom"}


def test_alignment_default_and_parity(spark):
    m = league.matches(spark)
    f = features.raw_features(m)[0]
    default = {r["line_no"]: r for r in f.collect()}
    # Birch's form before each of its matches: null, 0, 3, 3, 6
    birch = [(1, "away"), (4, "home"), (6, "home"), (7, "home"), (9, "away")]
    assert [default[i][f"{side}_form"] for i, side in birch] == [None, 0, 3, 3, 6]
    parity = {r["line_no"]: r for r in features.attach_team_features_parity(m).collect()}
    assert [parity[i][f"{side}_form"] for i, side in birch] == [0, 0, 3, 3, 3]


def test_head_to_head_and_draw_frequency(spark):
    m = league.matches(spark)
    h2h = {r["line_no"]: r for r in stats.head_to_head(m, stats.league_priors(m)).collect()}
    first = h2h[1]
    assert (first["h2h_home_rate"], first["h2h_draw_rate"], first["h2h_away_rate"]) == pytest.approx((4 / 9, 2 / 9, 3 / 9))
    assert first["h2h_avg_goals"] == pytest.approx(21 / 9)
    assert (h2h[7]["h2h_home_rate"], h2h[7]["h2h_draw_rate"], h2h[7]["h2h_away_rate"], h2h[7]["h2h_avg_goals"]) == pytest.approx((0, 0, 1, 2))
    assert (h2h[9]["h2h_home_rate"], h2h[9]["h2h_away_rate"], h2h[9]["h2h_avg_goals"]) == pytest.approx((0.5, 0.5, 1.5))
    freq = {r["team"]: r["draw_frequency"] for r in stats.team_draw_frequency(stats.venue_draw_rates(m)).collect()}
    assert freq == pytest.approx({"Ash": 1 / 6, "Birch": 0.0, "Cedar": 0.25, "Elm": 1 / 3})
    adv = stats.home_advantage(m).collect()[0]
    assert adv["home_advantage"] == 1.0


@pytest.mark.parametrize(
    "s,t,expected,label",
    [
        (95, 45, (0.518, 0.26, 0.222), "H"),
        (45, 95, (0.266444, 0.273333, 0.460222), "A"),
        (60, 70, (0.35, 0.3, 0.35), "D"),
        (50, 50, (0.386777, 0.290909, 0.322314), "H"),
    ],
)
def test_strength_prior(spark, s, t, expected, label):
    df = spark.createDataFrame([(1, s, t)], "request_id long, home_strength int, away_strength int")
    r = scoring.strength_prior(df).collect()[0]
    assert (r["p_home"], r["p_draw"], r["p_away"]) == pytest.approx(expected, abs=1e-6)
    assert r["prediction"] == label


def test_upset_rule_and_draw_cap(spark):
    df = spark.createDataFrame(
        [(1, 95, 45, 0.2, 0.2, 0.6), (2, 70, 70, 0.3, 0.5, 0.2)],
        "request_id long, home_strength int, away_strength int, p_home double, p_draw double, p_away double",
    )
    parity = {r["request_id"]: r for r in scoring.correct_upsets(df, parity=True).collect()}
    assert (parity[1]["p_home"], parity[1]["p_draw"], parity[1]["p_away"]) == pytest.approx((0.9, 0.2, -0.1))
    fixed = {r["request_id"]: r for r in scoring.correct_upsets(df).collect()}
    assert (fixed[1]["p_home"], fixed[1]["p_draw"], fixed[1]["p_away"]) == pytest.approx((0.818182, 0.181818, 0), abs=1e-6)
    capped = {r["request_id"]: r for r in scoring.cap_draw_probability(scoring.correct_upsets(df)).collect()}
    assert (capped[2]["p_home"], capped[2]["p_draw"], capped[2]["p_away"]) == pytest.approx((0.36, 0.3, 0.34))
    assert capped[2]["prediction"] == "H" and capped[2]["capped"]
    assert capped[1]["prediction"] == "H" and not capped[1]["capped"]

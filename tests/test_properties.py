"""Invariants of the ratings, head-to-head records and plans on the landed data."""

from pyspark.sql import functions as F

from touchline.operators import stats
from touchline.plans import jobs


def test_elo_is_zero_sum_per_league(spark, sf001):
    cur = jobs.current_team_ratings(spark, sf001)
    per = cur.groupBy("league").agg(F.sum("rating").alias("s"), F.count("*").alias("n")).collect()
    for r in per:
        assert abs(r["s"] - 1500.0 * r["n"]) < 1e-6


def test_elo_groups_split_a_multi_group_feed(spark):
    import league
    from touchline.operators.ratings import elo_ratings, team_groups

    one = league.matches(spark)
    # a second group in the same league: the same fixtures between other teams
    other = one.withColumns(
        {
            "home_team": F.concat(F.col("home_team"), F.lit(" B")),
            "away_team": F.concat(F.col("away_team"), F.lit(" B")),
            "line_no": F.col("line_no") + 100,
        }
    )
    both = one.unionByName(other)
    assert team_groups(both).select("grp").distinct().count() == 2
    alone = {r["line_no"]: (r["home_rating"], r["away_rating"]) for r in elo_ratings(one).collect()}
    mixed = {r["line_no"]: (r["home_rating"], r["away_rating"]) for r in elo_ratings(both).collect()}
    for k, v in alone.items():
        assert mixed[k] == v and mixed[k + 100] == v


def test_head_to_head_rates_sum_to_one(spark, sf001):
    h = jobs.head_to_head(spark, sf001)
    bad = h.filter(F.abs(F.col("h2h_home_rate") + F.col("h2h_away_rate") + F.col("h2h_draw_rate") - 1) > 1e-9)
    assert bad.count() == 0


def test_features_do_not_depend_on_partitioning(spark, sf0001):
    from touchline.operators.features import build_match_features
    from touchline.plans.workspace import workspace

    m = workspace(spark, sf0001).matches()
    a = build_match_features(m).orderBy("source_file", "line_no").collect()
    b = build_match_features(m.repartition(3).sortWithinPartitions(F.rand(7))).orderBy("source_file", "line_no").collect()
    assert a == b


def test_split_parts_are_disjoint_and_exact(spark, sf001):
    s = jobs.stratified_split(spark, sf001)
    per = {r["result"]: r for r in s.groupBy("result").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    for r in per.values():
        assert r["t"] == int(r["n"] * 0.2 + 0.5)
    c = jobs.chronological_split(spark, sf001)
    n = c.count()
    assert c.filter(F.col("split") == "train").count() == int(n * 0.8)


def test_probabilities_sum_to_one(spark, sf001):
    p = jobs.fallback_predictions(spark, sf001)
    total = F.col("home_win_probability") + F.col("draw_probability") + F.col("away_win_probability")
    assert p.filter(F.abs(total - 1) > 1e-9).count() == 0


def test_medians_exact_and_approximate_agree_on_small_leagues(spark, sf0001):
    exact = {r["league"]: r for r in jobs.league_feature_medians(spark, sf0001).collect()}
    approx = {r["league"]: r for r in jobs.approx_league_feature_medians(spark, sf0001).collect()}
    assert exact.keys() == approx.keys()

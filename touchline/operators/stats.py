"""League, team, pair and season statistics over the clean match table.

All of these are aggregations with map-side partial aggregation, or windows
partitioned by a key whose size is bounded by the calendar (a pair of teams,
a team, a season's teams), so none funnels a league into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.timeline import match_order
from touchline.session import shared_dir

# Shares used for a result class that never occurs in a league.
ABSENT_HOME_RATE, ABSENT_AWAY_RATE, ABSENT_DRAW_RATE = 0.45, 0.25, 0.30
UNKNOWN_DRAW_RATE = 0.23
RESULT_LABELS = {"H": "Home wins", "D": "Draws", "A": "Away wins"}


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def outcome_distribution(m: DataFrame) -> DataFrame:
    """Share of home wins, draws and away wins in each league."""
    per = m.groupBy("league", "result").agg(F.count(F.lit(1)).alias("matches"))
    totals = m.groupBy("league").agg(F.count(F.lit(1)).alias("_n"))
    label = F.when(F.col("result") == "H", RESULT_LABELS["H"]).when(F.col("result") == "D", RESULT_LABELS["D"]).otherwise(
        RESULT_LABELS["A"]
    )
    return per.join(totals, "league").select(
        "league", "result", label.alias("label"), "matches", (F.col("matches") / F.col("_n")).alias("share")
    )


def league_priors(m: DataFrame) -> DataFrame:
    """Result shares (0.45/0.25/0.30 for a class that never occurs) and goals per match."""
    agg = m.groupBy("league").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result") == "H").alias("_h"),
        F.count_if(F.col("result") == "A").alias("_a"),
        F.count_if(F.col("result") == "D").alias("_d"),
        (F.avg("home_goals") + F.avg("away_goals")).alias("avg_goals"),
    )

    def rate(c: str, absent: float) -> Column:
        return F.when(F.col(c) > 0, F.col(c) / F.col("matches")).otherwise(F.lit(absent))

    return agg.select(
        "league",
        "matches",
        rate("_h", ABSENT_HOME_RATE).alias("home_rate"),
        rate("_a", ABSENT_AWAY_RATE).alias("away_rate"),
        rate("_d", ABSENT_DRAW_RATE).alias("draw_rate"),
        "avg_goals",
    )


def home_advantage(m: DataFrame, min_matches: int = 100) -> DataFrame:
    """2 x home-win share when a league has more than 100 matches (0.45 if no home wins), else 1."""
    agg = m.groupBy("league").agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("result") == "H").alias("_h"))
    share = F.when(F.col("_h") > 0, F.col("_h") / F.col("matches")).otherwise(F.lit(0.45))
    return agg.select(
        "league",
        "matches",
        F.when(F.col("matches") > min_matches, 2.0 * share).otherwise(F.lit(1.0)).alias("home_advantage"),
    )


def venue_draw_rates(m: DataFrame) -> DataFrame:
    """Each team's share of draws at home and away, over its whole history."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.lit("home").alias("venue")),
        F.struct(F.col("away_team").alias("team"), F.lit("away").alias("venue")),
    )
    return (
        m.select("league", "result", F.inline(sides))
        .filter(F.col("team").isNotNull())
        .groupBy("league", "team", "venue")
        .agg(F.count(F.lit(1)).alias("matches"), _share(F.col("result") == "D").alias("draw_rate"))
    )


def team_draw_frequency(rates: DataFrame) -> DataFrame:
    """Plain mean of a team's home and away draw rates; a missing venue copies the other."""
    home = rates.filter(F.col("venue") == "home").select("league", "team", F.col("draw_rate").alias("h"))
    away = rates.filter(F.col("venue") == "away").select("league", "team", F.col("draw_rate").alias("a"))
    both = home.join(away, ["league", "team"], "full_outer")
    h = F.coalesce("h", "a")
    a = F.coalesce("a", "h")
    return both.select("league", "team", h.alias("home_rate"), a.alias("away_rate"), ((h + a) / 2.0).alias("draw_frequency"))


def match_draw_likelihood(m: DataFrame, freq: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Mean of the two teams' draw frequencies; a null team counts as 0.23.  The match columns ``keep`` follow."""
    f = freq.select("league", "team", "draw_frequency")
    hf = f.withColumnRenamed("team", "home_team").withColumnRenamed("draw_frequency", "_hf")
    af = f.withColumnRenamed("team", "away_team").withColumnRenamed("draw_frequency", "_af")
    out = m.select(*dict.fromkeys(["source_file", "line_no", "league", "home_team", "away_team", *keep])).join(
        hf, ["league", "home_team"], "left"
    ).join(af, ["league", "away_team"], "left")
    dl = (F.coalesce("_hf", F.lit(UNKNOWN_DRAW_RATE)) + F.coalesce("_af", F.lit(UNKNOWN_DRAW_RATE))) / 2.0
    return out.select("source_file", "line_no", "league", dl.alias("draw_likelihood"), *keep)


def head_to_head(m: DataFrame, priors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Record of all earlier meetings of the two teams, either venue, from the home side's view.

    A window over the unordered pair (a calendar-bounded partition).  No earlier
    meeting, or a null team, takes the league priors.  The match columns ``keep`` follow.
    """
    lo = F.least("home_team", "away_team")
    hi = F.greatest("home_team", "away_team")
    pair = Window.partitionBy("league", "_lo", "_hi").orderBy(*match_order()).rowsBetween(Window.unboundedPreceding, -1)
    used = ["source_file", "line_no", "league", "season", "match_date", "home_team", "away_team", "result", "home_goals", "away_goals"]
    base = m.select(*dict.fromkeys([*used, *keep])).withColumns({"_lo": lo, "_hi": hi})
    lo_won = F.when(
        ((F.col("result") == "H") & (F.col("home_team") == F.col("_lo")))
        | ((F.col("result") == "A") & (F.col("away_team") == F.col("_lo"))),
        1,
    ).otherwise(0)
    hi_won = F.when(
        ((F.col("result") == "H") & (F.col("home_team") == F.col("_hi")))
        | ((F.col("result") == "A") & (F.col("away_team") == F.col("_hi"))),
        1,
    ).otherwise(0)
    stats = base.withColumns(
        {
            "_n": F.count(F.lit(1)).over(pair),
            "_lo_w": F.sum(lo_won).over(pair),
            "_hi_w": F.sum(hi_won).over(pair),
            "_d": F.sum(F.when(F.col("result") == "D", 1).otherwise(0)).over(pair),
            "_g": F.sum(F.col("home_goals") + F.col("away_goals")).over(pair),
        }
    )
    home_is_lo = F.col("home_team") == F.col("_lo")
    home_w = F.when(home_is_lo, F.col("_lo_w")).otherwise(F.col("_hi_w"))
    away_w = F.when(home_is_lo, F.col("_hi_w")).otherwise(F.col("_lo_w"))
    p = priors.select(
        "league",
        F.col("home_rate").alias("_ph"),
        F.col("away_rate").alias("_pa"),
        F.col("draw_rate").alias("_pd"),
        F.col("avg_goals").alias("_pg"),
    )
    met = F.col("home_team").isNotNull() & F.col("away_team").isNotNull() & (F.col("_n") > 0)
    return stats.join(F.broadcast(p), "league", "left").select(
        "source_file",
        "line_no",
        "league",
        F.when(met, home_w / F.col("_n")).otherwise(F.col("_ph")).alias("h2h_home_rate"),
        F.when(met, away_w / F.col("_n")).otherwise(F.col("_pa")).alias("h2h_away_rate"),
        F.when(met, F.col("_d") / F.col("_n")).otherwise(F.col("_pd")).alias("h2h_draw_rate"),
        F.when(met, F.col("_g") / F.col("_n")).otherwise(F.col("_pg")).alias("h2h_avg_goals"),
        *keep,
    )


def list_teams(m: DataFrame) -> DataFrame:
    """Distinct non-null team names per league with their code-point order position."""
    names = (
        m.select("league", F.explode(F.array("home_team", "away_team")).alias("team"))
        .filter(F.col("team").isNotNull())
        .distinct()
    )
    # Binary collation orders UTF-8 bytes, which is code-point order.
    by_name = Window.partitionBy("league").orderBy(F.col("team").cast("binary"))
    return names.withColumn("position", F.row_number().over(by_name).cast("int"))


def season_points_per_game(tm: DataFrame) -> DataFrame:
    """Points per game of every team in every season (both venues)."""
    return tm.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("points").cast("bigint").alias("points"),
        F.avg("points").alias("ppg"),
    )


def season_cutoffs(ppg: DataFrame, lower: float = 0.33, upper: float = 0.67, min_teams: int = 3) -> DataFrame:
    """Tier cut-offs per (league, season); null when a season has fewer than three teams.

    Linear-interpolated percentiles: v(f) + (q(n-1) - f)(v(f+1) - v(f)).  Teams are
    first counted per distinct value, and the values at both ranks read off the running counts.
    """
    group = ["league", "season"]
    by_value = Window.partitionBy(*group).orderBy("ppg")
    counts = ppg.groupBy(*group, "ppg").agg(F.count("*").alias("_c")).withColumns(
        {"_to": F.sum("_c").over(by_value), "_n": F.sum("_c").over(Window.partitionBy(*group))}
    )
    at = lambda rank: F.max(F.when((F.col("_to") - F.col("_c") <= rank) & (rank < F.col("_to")), F.col("ppg")))
    rank = {name: F.lit(q) * (F.col("_n") - 1) for name, q in (("lower_cut", lower), ("upper_cut", upper))}
    ends = [f(F.floor(r)).alias(f"{name}_{end}") for name, r in rank.items() for end, f in (("v", at), ("w", lambda k: at(F.least(k + 1, F.col("_n") - 1))))]
    found = counts.groupBy(*group, "_n").agg(*ends)
    cut = lambda name: F.col(f"{name}_v") + (rank[name] - F.floor(rank[name])) * (F.col(f"{name}_w") - F.col(f"{name}_v"))
    return found.select(*group, *(F.when(F.col("_n") >= min_teams, cut(name)).alias(name) for name in rank))


def tier_of(value: Column, slack: float = 0.0) -> Column:
    """Tier by the cut-offs; values within ``slack`` of one count as reaching it."""
    return (
        F.when(F.col("upper_cut").isNull(), F.lit(None).cast("string"))
        .when(value >= F.col("upper_cut") - slack, F.lit("top"))
        .when(value <= F.col("lower_cut") + slack, F.lit("bottom"))
        .otherwise(F.lit("mid"))
    )


def season_tiers(ppg: DataFrame) -> DataFrame:
    """Each season's teams tagged top, mid or bottom by points per game, with the cut-offs."""
    cuts = season_cutoffs(ppg)
    return ppg.join(cuts, ["league", "season"]).select(
        "league", "season", "team", "ppg", "lower_cut", "upper_cut", tier_of(F.col("ppg"), slack=1e-9).alias("tier")
    )


def opponent_tiers(tm: DataFrame, ppg: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """Tag each timeline row with its opponent's season ppg (0 if none) and tier, by ``cuts`` or those of ``ppg``."""
    opp = ppg.select("league", "season", F.col("team").alias("opponent"), F.col("ppg").alias("_opp_ppg"))
    cuts = season_cutoffs(ppg) if cuts is None else cuts
    out = tm.join(opp, ["league", "season", "opponent"], "left").join(cuts, ["league", "season"], "left")
    opp_ppg = F.coalesce("_opp_ppg", F.lit(0.0))
    return out.withColumn("opponent_ppg", opp_ppg).withColumn("opponent_tier", tier_of(opp_ppg)).drop(
        "_opp_ppg", "lower_cut", "upper_cut"
    )


def pair_summary_parity(m: DataFrame) -> DataFrame:
    """Record of each ordered pair from its meetings with exactly that home and away team."""
    return (
        m.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
        .groupBy("league", "home_team", "away_team")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            _share(F.col("result") == "H").alias("home_rate"),
            _share(F.col("result") == "D").alias("draw_rate"),
            _share(F.col("result") == "A").alias("away_rate"),
            F.avg(F.col("home_goals") + F.col("away_goals")).alias("avg_goals"),
        )
    )


def pair_summary(m: DataFrame) -> DataFrame:
    """Ordered-pair record, falling back to the reversed fixtures when the pair never met this way."""
    direct = pair_summary_parity(m).filter(F.col("home_team") != F.col("away_team"))
    reversed_ = direct.select(
        "league",
        F.col("away_team").alias("home_team"),
        F.col("home_team").alias("away_team"),
        "meetings",
        F.col("away_rate").alias("home_rate"),
        "draw_rate",
        F.col("home_rate").alias("away_rate"),
        "avg_goals",
    )
    only_reversed = reversed_.join(direct.select("league", "home_team", "away_team"), ["league", "home_team", "away_team"], "left_anti")
    cols = ["league", "home_team", "away_team", "meetings", "home_rate", "draw_rate", "away_rate", "avg_goals"]
    return direct.select(*cols, F.lit("direct").alias("source")).unionByName(
        only_reversed.select(*cols, F.lit("reversed").alias("source"))
    )


def median_of_counts(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group from (group, value) counts.

    Rows are first counted per distinct value (a partial aggregation), so the
    ranking window only sees distinct values, never the raw rows.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value)
    cum = counts.withColumns(
        {
            "_hi": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_n": F.sum("_c").over(Window.partitionBy(*group)),
        }
    ).withColumn("_lo", F.col("_hi") - F.col("_c"))
    # Zero-based ranks of the middle values: (n - 1) / 2 and n / 2 (equal when n is odd).
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)
    hit1 = (F.col("_lo") <= k1) & (k1 < F.col("_hi"))
    hit2 = (F.col("_lo") <= k2) & (k2 < F.col("_hi"))
    return cum.groupBy(*group).agg(
        ((F.max(F.when(hit1, F.col(value))) + F.max(F.when(hit2, F.col(value)))) / 2.0).alias(value + "_median")
    )


def league_medians(values: DataFrame, columns: list[str]) -> DataFrame:
    """Exact medians of all ``columns`` per league (nulls ignored), from one pass over (league, name, value)."""
    medians = median_of_counts(values, ["league", "name"], "value")
    return medians.groupBy("league").agg(*(F.max(F.when(F.col("name") == c, F.col("value_median"))).alias(f"{c}_median") for c in columns))


def league_feature_medians(raw_features: DataFrame, columns=("home_ppg", "away_ppg", "home_form", "away_form")) -> DataFrame:
    """Exact per-league medians of the given columns before filling (nulls ignored)."""
    named = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns))
    shared_dir(raw_features.sparkSession)
    values = raw_features.select("league", F.inline(named)).checkpoint()
    # A league without any value keeps its row.
    marks = values.where("value is null").select("league").distinct()
    return marks.join(league_medians(values, list(columns)), "league", "full")


def approx_league_feature_medians(
    raw_features: DataFrame, columns=("home_ppg", "away_ppg", "home_form", "away_form"), accuracy: int = 10000
) -> DataFrame:
    """Per-league medians within a rank error of 1% of n, from mergeable quantile sketches.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per league that is
    merged map-side, so its cost does not depend on how the rows are spread.
    With accuracy 10000 the rank error is at most n / 10000, and for fewer
    values than that the summary is exact and returns a middle value.
    """
    return raw_features.groupBy("league").agg(
        *[F.percentile_approx(c, 0.5, accuracy).cast("double").alias(c + "_median") for c in columns]
    )


def fixture_draw_likelihood(fixtures: DataFrame, rates: DataFrame) -> DataFrame:
    """Home side's home draw share and away side's away draw share; missing or 0 counts as 0.23."""
    r = rates.select("league", "team", "venue", "draw_rate")
    home = r.filter(F.col("venue") == "home").select("league", F.col("team").alias("home_team"), F.col("draw_rate").alias("_h"))
    away = r.filter(F.col("venue") == "away").select("league", F.col("team").alias("away_team"), F.col("draw_rate").alias("_a"))
    j = fixtures.join(home, ["league", "home_team"], "left").join(away, ["league", "away_team"], "left")
    h = F.coalesce(F.when(F.col("_h") != 0, F.col("_h")), F.lit(UNKNOWN_DRAW_RATE))
    a = F.coalesce(F.when(F.col("_a") != 0, F.col("_a")), F.lit(UNKNOWN_DRAW_RATE))
    return j.select("request_id", h.alias("home_rate"), a.alias("away_rate"), ((h + a) / 2.0).alias("draw_likelihood"))


def fixture_pair_history(fixtures: DataFrame, m: DataFrame) -> DataFrame:
    """Past meetings of each requested pair, either venue: an equi-join on the unordered pair."""
    pairs = fixtures.select("league", "home_team", "away_team").distinct().withColumns(
        {"_lo": F.least("home_team", "away_team"), "_hi": F.greatest("home_team", "away_team")}
    )
    games = m.select(
        "league",
        "source_file",
        "line_no",
        "season",
        "match_date",
        F.col("home_team").alias("match_home"),
        F.col("away_team").alias("match_away"),
        "home_goals",
        "away_goals",
        "result",
    ).withColumns({"_lo": F.least("match_home", "match_away"), "_hi": F.greatest("match_home", "match_away")})
    return pairs.join(games, ["league", "_lo", "_hi"]).select(
        "league", "home_team", "away_team", "source_file", "line_no", "season", "match_date",
        "match_home", "match_away", "home_goals", "away_goals", "result",
        (F.col("match_home") == F.col("home_team")).alias("same_venue"),
    )

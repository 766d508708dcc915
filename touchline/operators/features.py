"""The 35 pre-match features of every match.

Plan shape: the team timeline (two rows per match) is tagged with opponent
tiers (a join against the small per-season standings), then every per-team
statistic is computed in one window pass partitioned by (league, team).
The two sides are pivoted back to one row per match with a single
aggregation keyed by the match line.  Elo, head-to-head and draw likelihood
are joined by the same key; league-level values (home advantage, fill
medians) are per-league rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import stats as S
from touchline.operators import timeline as TL
from touchline.operators.ratings import by_group, elo_ratings, team_groups
from touchline.schema import FEATURES, FILL_CONSTANTS, INT_FEATURES

ROLLING = ["form", "goal_diff", "streak", "ewm_08", "momentum"]
TIER_FORM = ["vs_top", "vs_bottom"]
PRIOR = ["ppg", "avg_for", "avg_against"]
MATCH_HEAD = ["source_file", "line_no", "league", "season", "match_date", "home_team", "away_team", "result"]
# What timelines and records are worked out from; one list, so that matches are dealt out once for all of them.
PLAYED = [*MATCH_HEAD, "home_goals", "away_goals"]
LINE = ["league", "source_file", "line_no"]


def _league() -> Column:
    """The league of a circle of teams (see :func:`touchline.operators.ratings.by_group`)."""
    return F.substring_index("league", "\n", 1)


def circled(df: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with the circle of teams that meet each other in place of the league."""
    return by_group(df, groups).drop("league").withColumnRenamed("circle", "league")


def deal_out(df: DataFrame, groups: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows, dealt out once by circle, which takes the place of the league.

    All that is then worked out or joined within a circle stays where it is.
    """
    return circled(df, groups).select(*columns).repartition("league")


def of_leagues(df: DataFrame) -> DataFrame:
    """The rows with their league in place of the circle."""
    return df.withColumn("league", _league())


def of_circles(apart: DataFrame, by_league: DataFrame) -> DataFrame:
    """A small table of leagues, with each league's rows for every one of its circles."""
    circles = apart.select("league").distinct().withColumns({"_circle": F.col("league"), "league": _league()})
    return F.broadcast(by_league.join(circles, "league").drop("league").withColumnRenamed("_circle", "league"))


def tiered_timeline(m: DataFrame, groups: DataFrame) -> DataFrame:
    """Team timeline with sequence numbers and opponent tiers, dealt out by circle."""
    # Standings are summed up before matches are dealt out.
    apart = circled(m, groups)
    ppg = S.season_points_per_game(TL.team_matches(apart))
    cuts = of_circles(apart, S.season_cutoffs(of_leagues(ppg)))
    return TL.match_sequence(S.opponent_tiers(TL.team_matches(deal_out(m, groups, PLAYED)), ppg, cuts))


def timeline_stats(m: DataFrame, groups: DataFrame) -> DataFrame:
    """Team timeline by circle with sequence numbers, opponent tiers and every per-team statistic."""
    return TL.with_tier_form(TL.with_prior_stats(TL.with_rolling_stats(tiered_timeline(m, groups))))


def form_vs_tier(m: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Team timeline with mean points against top and bottom opponents."""
    return of_leagues(TL.with_tier_form(tiered_timeline(m, team_groups(m) if groups is None else groups)))


def side_values(stats: DataFrame, parity: bool = False) -> DataFrame:
    """Per timeline row, the values each feature takes for that side of the match.

    Default: rolling values after the team's previous match (lagged by one).
    Parity: the k-th venue row takes the k-th overall row's rolling values,
    and tier form is the row's own, current match included.
    """
    if parity:
        return TL.parity_alignment(stats, ROLLING, ("league", "team", *PRIOR, *TIER_FORM))
    lagged = {c: TL.previous(c) for c in ROLLING + TIER_FORM}
    return stats.withColumns(lagged).select("source_file", "line_no", "venue", "league", "team", *PRIOR, *ROLLING, *TIER_FORM)


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def _medians(sides: DataFrame) -> DataFrame:
    """League medians of the pre-fill ppg and form, per venue column, from the side rows."""
    value = lambda c: F.struct(F.concat("venue", F.lit(f"_{c}")).alias("name"), F.col(c).cast("double").alias("value"))
    return S.league_medians(sides.select("league", F.inline(F.array(value("ppg"), value("form")))), ["home_ppg", "away_ppg", "home_form", "away_form"])


def points_and_form(m: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Points per game and form of both sides before every match, unfilled, with the league."""
    groups = team_groups(m) if groups is None else groups
    sides = TL.sides_to_matches(side_values(timeline_stats(m, groups), parity=False), ["ppg", "form"], ("league",))
    return of_leagues(deal_out(m, groups, PLAYED).select(*LINE).join(sides, LINE, "left"))


def raw_features(m: DataFrame, parity: bool = False, elo: DataFrame | None = None, groups: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Features before filling, plus the per-league fill medians.

    Matches and ratings are dealt out once, by the circle of teams that meet each
    other, which takes the place of the league in all that is worked out team by team.
    """
    groups = team_groups(m) if groups is None else groups
    if elo is None:
        elo = elo_ratings(m, groups)
    apart = circled(m, groups)
    draws = S.team_draw_frequency(S.venue_draw_rates(apart))
    priors = of_circles(apart, S.league_priors(m))

    sides = side_values(timeline_stats(m, groups), parity)
    rated = deal_out(m, groups, PLAYED).join(deal_out(elo, groups, [*LINE, "home_rating", "away_rating"]), LINE, "left")
    keep = ["season", "match_date", "home_team", "away_team", "result", "home_rating", "away_rating"]
    likely = S.match_draw_likelihood(rated, draws, [*keep, "home_goals", "away_goals"])
    met = S.head_to_head(likely, priors, [*keep, "draw_likelihood"])
    joined = of_leagues(met.join(TL.sides_to_matches(sides, PRIOR + ROLLING + TIER_FORM, ("league",)), LINE, "left"))
    return joined.join(F.broadcast(S.home_advantage(m).select("league", "home_advantage")), "league", "left"), _medians(of_leagues(sides))


def fill_features(joined: DataFrame, medians: DataFrame) -> DataFrame:
    """Differences and flags first (null becomes 0), then the fill values."""
    c = F.col
    rating_diff = c("home_rating") - c("away_rating")
    form_diff = c("home_form") - c("away_form")
    momentum_diff = c("home_momentum") - c("away_momentum")
    pre = joined.withColumns(
        {
            "rating_diff": F.coalesce(rating_diff, F.lit(0.0)),
            "form_diff": F.coalesce(form_diff.cast("double"), F.lit(0.0)),
            "momentum_diff": F.coalesce(momentum_diff, F.lit(0.0)),
            "closely_matched": _flag(F.abs(rating_diff) < 50),
            "similar_form": _flag(F.abs(form_diff) < 3),
            "home_last_win": _flag(c("home_streak") > 0),
            "away_last_win": _flag(c("away_streak") > 0),
        }
    ).join(F.broadcast(medians), "league", "left")
    home_form = F.coalesce(c("home_form").cast("double"), c("home_form_median"))
    away_form = F.coalesce(c("away_form").cast("double"), c("away_form_median"))
    filled = pre.withColumns(
        {
            "home_ppg": F.coalesce(c("home_ppg"), c("home_ppg_median")),
            "away_ppg": F.coalesce(c("away_ppg"), c("away_ppg_median")),
            "home_form": home_form,
            "away_form": away_form,
            "home_ewm_form": F.coalesce(c("home_ewm_08"), home_form / 5.0),
            "away_ewm_form": F.coalesce(c("away_ewm_08"), away_form / 5.0),
            **{name: F.coalesce(c(name), F.lit(value)) for name, value in FILL_CONSTANTS.items()},
        }
    )
    typed = [
        (c(f).cast("int") if f in INT_FEATURES else c(f).cast("double")).alias(f)
        for f in FEATURES
    ]
    return filled.select(*MATCH_HEAD, *typed)


def build_match_features(m: DataFrame, parity: bool = False, elo: DataFrame | None = None, groups: DataFrame | None = None) -> DataFrame:
    """One row per match with its keys and the 35 features in model order."""
    joined, medians = raw_features(m, parity, elo, groups)
    return fill_features(joined, medians)


def attach_team_features_parity(m: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Rolling values put on match rows by the positional rule, unfilled."""
    groups = team_groups(m) if groups is None else groups
    aligned = TL.parity_alignment(timeline_stats(m, groups), ROLLING, ("league",))
    per_match = TL.sides_to_matches(aligned, ROLLING, ("league",))
    out = of_leagues(deal_out(m, groups, PLAYED).select(*LINE).join(per_match, LINE, "left"))
    cols = []
    for name, src, typ in [
        ("form", "form", "int"), ("goal_diff", "goal_diff", "int"), ("streak", "streak", "int"),
        ("ewm_form", "ewm_08", "double"), ("momentum", "momentum", "double"),
    ]:
        for side in ("home", "away"):
            cols.append(F.col(f"{side}_{src}").cast(typ).alias(f"{side}_{name}"))
    order = [
        "home_form", "away_form", "home_goal_diff", "away_goal_diff", "home_streak", "away_streak",
        "home_ewm_form", "away_ewm_form", "home_momentum", "away_momentum",
    ]
    return out.select("source_file", "line_no", "league", *cols).select("source_file", "line_no", "league", *order)


def pre_match_form(m: DataFrame) -> DataFrame:
    """Each side's form before the match (after its previous match) and which side was in better form."""
    tm = TL.team_matches(m)
    seq = TL.match_sequence(tm)
    prev = TL.with_rolling_stats(seq).withColumn("prev_form", TL.previous("form"))
    per_match = TL.sides_to_matches(prev.select("source_file", "line_no", "venue", "prev_form"), ["prev_form"])
    out = m.select("source_file", "line_no", "league", "home_team", "away_team").join(
        per_match, ["source_file", "line_no"], "left"
    )
    diff = F.col("home_prev_form") - F.col("away_prev_form")
    return out.select(
        "source_file",
        "line_no",
        "league",
        "home_team",
        "away_team",
        F.col("home_prev_form").cast("int").alias("home_form"),
        F.col("away_prev_form").cast("int").alias("away_form"),
        diff.cast("int").alias("form_diff"),
        F.when(diff > 0, "home").when(diff < 0, "away").when(diff == 0, "level").alias("better"),
    )


def team_venue_profile(features: DataFrame) -> DataFrame:
    """All-time mean of each side's rating, form, streak and goal averages per team and venue."""
    cols = ["rating", "form", "streak", "avg_for", "avg_against"]

    def side(venue: str) -> Column:
        return F.struct(
            F.col(f"{venue}_team").alias("team"),
            F.lit(venue).alias("venue"),
            *[F.col(f"{venue}_{c}").cast("double").alias(c) for c in cols],
        )

    return (
        features.select("league", F.inline(F.array(side("home"), side("away"))))
        .filter(F.col("team").isNotNull())
        .groupBy("league", "team", "venue")
        .agg(F.count(F.lit(1)).alias("matches"), *[F.avg(c).alias(c) for c in cols])
    )


def league_feature_means(features: DataFrame) -> DataFrame:
    """Mean of every feature per league, over the filled feature rows."""
    return features.groupBy("league").agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES])


def fixture_features(fixtures: DataFrame, features: DataFrame, m: DataFrame) -> DataFrame:
    """Feature row of each requested fixture from its league's history.

    Starts from the league means, overlays the home team's home profile and
    the away team's away profile, and the ordered pair's record (with
    reversed fixtures); then recomputes differences, closeness flags and the
    fixture draw likelihood.  Every lookup is an equi-join on league and team
    names, so a table of any number of fixtures is scored in one plan.
    """
    means = league_feature_means(features)
    profile = team_venue_profile(features)
    pairs = S.pair_summary(m)
    draw = S.fixture_draw_likelihood(fixtures, S.venue_draw_rates(m))
    prof_cols = ["rating", "form", "streak", "avg_for", "avg_against"]

    def prof(venue: str) -> DataFrame:
        return profile.filter(F.col("venue") == venue).select(
            "league", F.col("team").alias(f"{venue}_team"), *[F.col(c).alias(f"_{venue}_{c}") for c in prof_cols]
        )

    p = pairs.select(
        "league", "home_team", "away_team",
        F.col("home_rate").alias("_ph"), F.col("draw_rate").alias("_pd"),
        F.col("away_rate").alias("_pa"), F.col("avg_goals").alias("_pg"),
    )
    j = (
        fixtures.select("request_id", "league", "home_team", "away_team")
        .join(means, "league", "left")
        .join(prof("home"), ["league", "home_team"], "left")
        .join(prof("away"), ["league", "away_team"], "left")
        .join(p, ["league", "home_team", "away_team"], "left")
        .join(draw.withColumnRenamed("draw_likelihood", "_dl").select("request_id", "_dl"), "request_id", "left")
    )
    c = F.col
    over = {}
    for venue in ("home", "away"):
        has = c(f"_{venue}_rating").isNotNull()
        for col in prof_cols:
            over[f"{venue}_{col}"] = F.when(has, c(f"_{venue}_{col}")).otherwise(c(f"{venue}_{col}"))
    has_pair = c("_ph").isNotNull()
    over.update(
        {
            "h2h_home_rate": F.when(has_pair, c("_ph")).otherwise(c("h2h_home_rate")),
            "h2h_draw_rate": F.when(has_pair, c("_pd")).otherwise(c("h2h_draw_rate")),
            "h2h_away_rate": F.when(has_pair, c("_pa")).otherwise(c("h2h_away_rate")),
            "h2h_avg_goals": F.when(has_pair, c("_pg")).otherwise(c("h2h_avg_goals")),
            "draw_likelihood": c("_dl"),
        }
    )
    step = j.withColumns(over)
    step = step.withColumns(
        {"rating_diff": c("home_rating") - c("away_rating"), "form_diff": c("home_form") - c("away_form")}
    ).withColumns(
        {
            "closely_matched": _flag(F.abs(c("rating_diff")) < 50).cast("double"),
            "similar_form": _flag(F.abs(c("form_diff")) < 3).cast("double"),
        }
    )
    return step.select("request_id", *[c(f).cast("double").alias(f) for f in FEATURES])

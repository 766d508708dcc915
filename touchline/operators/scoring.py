"""Scoring tables of fixtures: strength lookups, model-free rules, adjustments, explanations.

Every operator takes a whole table of fixture requests.  Lookups against
per-league dimension tables (strengths, overrides) are equi-joins on
(league, team); the dimensions are broadcast only behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import one_decimal, percent
from touchline.schema import DEFAULT_STRENGTH, FEATURES, MODEL_DISPLAY_NAMES, PLACEHOLDER_BADGE

HOME_BONUS_POINTS = 10


def argmax_label(p_home: Column, p_draw: Column, p_away: Column) -> Column:
    """The label of the largest probability; ties go H, then D, then A."""
    return (
        F.when((p_home >= p_draw) & (p_home >= p_away), F.lit("H"))
        .when(p_draw >= p_away, F.lit("D"))
        .otherwise(F.lit("A"))
    )


def team_attributes(fixtures: DataFrame, strengths: DataFrame) -> DataFrame:
    """Each side's strength (default 50), badge (default placeholder) and whether it is known."""
    dim = strengths.select("league", "team", "strength", "badge_url").dropDuplicates(["league", "team"])
    out = fixtures
    for side in ("home", "away"):
        d = dim.select(
            "league",
            F.col("team").alias(f"{side}_team"),
            F.col("strength").alias(f"_{side}_s"),
            F.col("badge_url").alias(f"_{side}_b"),
            F.lit(True).alias(f"_{side}_k"),
        )
        out = out.join(d, ["league", f"{side}_team"], "left")
    cols = {}
    for side in ("home", "away"):
        cols[f"{side}_strength"] = F.coalesce(F.col(f"_{side}_s"), F.lit(DEFAULT_STRENGTH)).cast("int")
        cols[f"{side}_badge"] = F.coalesce(F.col(f"_{side}_b"), F.lit(PLACEHOLDER_BADGE))
        cols[f"known_{side}"] = F.coalesce(F.col(f"_{side}_k"), F.lit(False))
    return out.withColumns(cols).drop(*[f"_{s}_{x}" for s in ("home", "away") for x in "sbk"])


def strength_probabilities(s: Column, t: Column) -> tuple[Column, Column, Column]:
    """Model-free probabilities from strengths with a +10 home bonus, normalised."""
    total = s + HOME_BONUS_POINTS + t
    h = (s + HOME_BONUS_POINTS) / total
    a = t / total
    draw = F.least(F.lit(0.3), F.greatest(F.lit(0.15), 0.2 + 0.1 * (1 - F.abs(h - a))))
    ph = h * (1 - draw)
    pa = a * (1 - draw)
    norm = ph + pa + draw
    return ph / norm, draw / norm, pa / norm


def strict_label(p_home: Column, p_draw: Column, p_away: Column) -> Column:
    """H if p_home is strictly the largest, A if p_away is, else D."""
    return (
        F.when((p_home > p_draw) & (p_home > p_away), F.lit("H"))
        .when((p_away > p_home) & (p_away > p_draw), F.lit("A"))
        .otherwise(F.lit("D"))
    )


def strength_prior(attrs: DataFrame) -> DataFrame:
    """Add p_home, p_draw, p_away and the strict-maximum prediction from the two strengths."""
    ph, pd_, pa = strength_probabilities(F.col("home_strength"), F.col("away_strength"))
    return attrs.withColumns({"p_home": ph, "p_draw": pd_, "p_away": pa}).withColumn(
        "prediction", strict_label(F.col("p_home"), F.col("p_draw"), F.col("p_away"))
    )


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.lit(hi), F.greatest(F.lit(lo), x))


def strength_features(attrs: DataFrame) -> DataFrame:
    """Cold-start feature row of each fixture from the two strengths alone (no noise)."""
    s = F.col("home_strength").cast("double")
    t = F.col("away_strength").cast("double")
    home_form = _clamp(s / 10.0, 0.0, 15.0)
    away_form = _clamp(t / 10.0, 0.0, 15.0)
    home_for, home_against = 1 + s / 100.0, 1.5 - s / 150.0
    away_for, away_against = 0.8 + t / 100.0, 1.7 - t / 150.0
    home_streak = _clamp(F.floor(s / 20.0), 0, 5).cast("int")
    away_streak = _clamp(F.floor(t / 30.0), 0, 3).cast("int")
    values = {
        "home_ppg": F.lit(0.0),
        "away_ppg": F.lit(0.0),
        "home_rating": 1400 + 2 * s,
        "away_rating": 1400 + 2 * t,
        "rating_diff": (1400 + 2 * s) - (1400 + 2 * t),
        "home_form": home_form,
        "away_form": away_form,
        "form_diff": home_form - away_form,
        "draw_likelihood": F.greatest(F.lit(0.1), 0.3 - F.abs(s - t) / 100.0),
        "closely_matched": F.when(F.abs(s - t) < 15, 1).otherwise(0),
        "similar_form": F.when(F.abs(home_form - away_form) < 3, 1).otherwise(0),
        "home_avg_for": home_for,
        "home_avg_against": home_against,
        "away_avg_for": away_for,
        "away_avg_against": away_against,
        "home_goal_diff": 10 * (home_for - home_against),
        "away_goal_diff": 10 * (away_for - away_against),
        "h2h_home_rate": s / (s + t) + 0.1,
        "h2h_away_rate": t / (s + t) - 0.1,
        "h2h_draw_rate": F.lit(0.2),
        "h2h_avg_goals": F.lit(2.5),
        "home_streak": home_streak,
        "away_streak": away_streak,
        "home_advantage": F.lit(1.5),
        "home_last_win": F.when(home_streak > 0, 1).otherwise(0),
        "away_last_win": F.when(away_streak > 0, 1).otherwise(0),
        "home_ewm_form": 1.1 * home_form,
        "away_ewm_form": 1.1 * away_form,
        "home_vs_top": s / 25.0,
        "home_vs_bottom": s / 20.0,
        "away_vs_top": t / 30.0,
        "away_vs_bottom": t / 25.0,
        "home_momentum": s / 300.0,
        "away_momentum": t / 300.0,
        "momentum_diff": s / 300.0 - t / 300.0,
    }
    return attrs.withColumns(values)


def select_features(df: DataFrame, keys: list[str]) -> DataFrame:
    """Project keys and the 35 features in model order with their declared types."""
    from touchline.schema import INT_FEATURES

    return df.select(
        *keys,
        *[(F.col(f).cast("int") if f in INT_FEATURES else F.col(f).cast("double")).alias(f) for f in FEATURES],
    )


def fallback_key_factors(s: Column, t: Column, p_home: Column, p_draw: Column, p_away: Column) -> Column:
    return F.create_map(
        F.lit("rating_difference"),
        F.concat(F.lit("Team strength difference: "), (s - t).cast("string")),
        F.lit("home_advantage"),
        F.lit("Home advantage applied: +10 points"),
        F.lit("prediction_confidence"),
        F.concat(F.lit("Confidence: "), percent(F.greatest(p_home, p_draw, p_away))),
        F.lit("model_used"),
        F.lit("Prediction made using fallback strength-based model"),
    )


RESPONSE_COLUMNS = [
    "request_id", "league", "home_team", "away_team", "home_win_probability", "draw_probability",
    "away_win_probability", "prediction", "model_used", "key_factors",
]


def fallback_predictions(attrs: DataFrame) -> DataFrame:
    """The service's answer when no model is loaded: strength probabilities and fixed texts."""
    p = strength_prior(attrs)
    label = (
        F.when(F.col("p_home") > F.col("p_away"), F.lit("H"))
        .when(F.col("p_away") > F.col("p_home"), F.lit("A"))
        .otherwise(F.lit("D"))
    )
    return p.select(
        "request_id",
        "league",
        "home_team",
        "away_team",
        F.col("p_home").alias("home_win_probability"),
        F.col("p_draw").alias("draw_probability"),
        F.col("p_away").alias("away_win_probability"),
        label.alias("prediction"),
        F.lit(MODEL_DISPLAY_NAMES["fallback"]).alias("model_used"),
        fallback_key_factors(
            F.col("home_strength"), F.col("away_strength"), F.col("p_home"), F.col("p_draw"), F.col("p_away")
        ).alias("key_factors"),
    )


def route_models(requests: DataFrame, available=("gradient_boosting", "random_forest", "xgboost", "ensemble")) -> DataFrame:
    """Resolve each requested model name exactly; unknown or null names get gradient boosting."""
    avail = set(available)
    mt = F.col("model_type")
    resolved = (
        F.when((mt == "random_forest") & F.lit("random_forest" in avail), F.lit("random_forest"))
        .when((mt == "xgboost") & F.lit("xgboost" in avail), F.lit("xgboost"))
        .when(mt == "ensemble", F.lit("ensemble"))
        .otherwise(F.lit("gradient_boosting"))
    )
    final = F.when(resolved.isin(*avail) if avail else F.lit(False), resolved).otherwise(F.lit("fallback"))
    display = F.create_map(*[x for k, v in MODEL_DISPLAY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return requests.withColumn("resolved", final).withColumn("model_used", display[F.col("resolved")])


def apply_overrides(p: DataFrame, overrides: DataFrame) -> DataFrame:
    """Fixed probabilities for listed fixtures; the mirrored pair swaps home and away."""
    o = F.broadcast(overrides.select("league", "home_team", "away_team", "p_home", "p_draw", "p_away"))
    direct = o.select(
        "league", "home_team", "away_team",
        F.col("p_home").alias("_dh"), F.col("p_draw").alias("_dd"), F.col("p_away").alias("_da"),
    )
    mirror = o.select(
        "league",
        F.col("away_team").alias("home_team"),
        F.col("home_team").alias("away_team"),
        F.col("p_away").alias("_mh"),
        F.col("p_draw").alias("_md"),
        F.col("p_home").alias("_ma"),
    )
    keys = ["league", "home_team", "away_team"]
    j = p.join(direct, keys, "left").join(mirror, keys, "left")
    has_direct = F.col("_dh").isNotNull()
    has_mirror = F.col("_mh").isNotNull()
    out = j.withColumns(
        {
            "p_home": F.when(has_direct, F.col("_dh")).when(has_mirror, F.col("_mh")).otherwise(F.col("p_home")),
            "p_draw": F.when(has_direct, F.col("_dd")).when(has_mirror, F.col("_md")).otherwise(F.col("p_draw")),
            "p_away": F.when(has_direct, F.col("_da")).when(has_mirror, F.col("_ma")).otherwise(F.col("p_away")),
            "overridden": has_direct | has_mirror,
        }
    ).drop("_dh", "_dd", "_da", "_mh", "_md", "_ma")
    return out.withColumn("prediction", argmax_label(F.col("p_home"), F.col("p_draw"), F.col("p_away")))


def correct_upsets(p: DataFrame, parity: bool = False, gap_threshold: int = 20) -> DataFrame:
    """Overrule an away-favouring model against a much stronger home side.

    Fires when home - away strength > 20 and p_home < p_away: p_home becomes
    0.6 + min(0.3, gap / 100), p_draw 0.2 and p_away the rest.  By default a
    negative p_away is floored at 0 and the three renormalised; ``parity``
    keeps the raw values.  Rows that do not fire keep their probabilities.
    """
    gap = F.col("home_strength") - F.col("away_strength")
    fired = (gap > gap_threshold) & (F.col("p_home") < F.col("p_away"))
    new_home = 0.6 + F.least(F.lit(0.3), gap / 100.0)
    new_draw = F.lit(0.2)
    new_away = 1 - new_home - 0.2
    if not parity:
        floored = F.greatest(new_away, F.lit(0.0))
        total = new_home + new_draw + floored
        new_home, new_draw, new_away = new_home / total, new_draw / total, floored / total
    return p.withColumns(
        {
            "fired": fired,
            "p_home": F.when(fired, new_home).otherwise(F.col("p_home")),
            "p_draw": F.when(fired, new_draw).otherwise(F.col("p_draw")),
            "p_away": F.when(fired, new_away).otherwise(F.col("p_away")),
        }
    ).withColumn(
        "prediction", F.when(F.col("fired"), F.lit("H")).otherwise(argmax_label(F.col("p_home"), F.col("p_draw"), F.col("p_away")))
    )


def cap_draw_probability(p: DataFrame, cap: float = 0.3) -> DataFrame:
    """When the upset rule did not fire: draw mass above 0.3 goes 70/30 to the stronger/other side.

    Expects the ``fired`` column of :func:`correct_upsets`.  The away side counts
    as stronger when strengths are equal.
    """
    capped = ~F.col("fired") & (F.col("p_draw") > cap)
    excess = F.col("p_draw") - cap
    home_stronger = F.col("home_strength") > F.col("away_strength")
    return p.withColumns(
        {
            "capped": capped,
            "p_home": F.when(capped, F.col("p_home") + F.when(home_stronger, 0.7).otherwise(0.3) * excess).otherwise(F.col("p_home")),
            "p_away": F.when(capped, F.col("p_away") + F.when(home_stronger, 0.3).otherwise(0.7) * excess).otherwise(F.col("p_away")),
            "p_draw": F.when(capped, F.lit(cap)).otherwise(F.col("p_draw")),
        }
    ).withColumn(
        "prediction", F.when(F.col("fired"), F.lit("H")).otherwise(argmax_label(F.col("p_home"), F.col("p_draw"), F.col("p_away")))
    )


def model_key_factors(model_name: Column, model_text: Column | None = None) -> Column:
    """Key-factor texts of a model prediction (rating gap, forms, confidence, model)."""
    if model_text is None:
        model_text = F.concat(F.lit("Prediction made using "), model_name, F.lit(" model"))
    return F.create_map(
        F.lit("rating_difference"),
        F.concat(F.lit("Rating difference: "), one_decimal(F.col("rating_diff")), F.lit(" (positive favors home team)")),
        F.lit("form_comparison"),
        F.concat(
            F.lit("Form: "), F.col("home_team"), F.lit(" "), one_decimal(F.col("home_form")),
            F.lit(" vs "), F.col("away_team"), F.lit(" "), one_decimal(F.col("away_form")),
        ),
        F.lit("prediction_confidence"),
        F.concat(F.lit("Confidence: "), percent(F.greatest("p_home", "p_draw", "p_away"))),
        F.lit("model_used"),
        model_text,
    )


def explain_predictions(pred: DataFrame, model_name: Column) -> DataFrame:
    """Confidence, named outcome, rounded percentages and key-factor texts of each prediction."""
    outcome = (
        F.when(F.col("prediction") == "H", F.col("home_team"))
        .when(F.col("prediction") == "A", F.col("away_team"))
        .otherwise(F.lit("Draw"))
    )
    return pred.select(
        "request_id",
        F.greatest("p_home", "p_draw", "p_away").alias("confidence"),
        outcome.alias("outcome"),
        percent(F.col("p_home")).alias("home_pct"),
        percent(F.col("p_draw")).alias("draw_pct"),
        percent(F.col("p_away")).alias("away_pct"),
        model_key_factors(model_name).alias("key_factors"),
    )


def key_factor_rows(explained: DataFrame) -> DataFrame:
    """One displayable row per key factor, labelled with underscores turned into spaces."""
    return explained.select("request_id", F.explode("key_factors").alias("factor", "value")).select(
        "request_id", "factor", F.regexp_replace("factor", "_", " ").alias("label"), "value"
    )


def all_fixtures(strengths: DataFrame) -> DataFrame:
    """Every ordered pair of two different teams of each league, with their strengths.

    The output is the full fixture grid by definition (n(n-1) rows for n teams);
    it is an equi-join on league, quadratic only in a league's team count.
    """
    teams = strengths.select("league", "team", "strength").dropDuplicates(["league", "team"])
    home = teams.select("league", F.col("team").alias("home_team"), F.col("strength").alias("home_strength"))
    away = teams.select("league", F.col("team").alias("away_team"), F.col("strength").alias("away_strength"))
    return home.join(away, "league").filter(F.col("home_team") != F.col("away_team"))

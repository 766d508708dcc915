"""End-to-end jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed Parquet tables
(``result_rows``, ``result_files``, ``team_aliases``, ``fixture_requests``,
``team_strengths``, ``prob_overrides``) and returns a DataFrame.  Jobs that
build on the clean match table, Elo ratings or the feature table share one
written copy per session (see :mod:`touchline.plans.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import accuracy, clean, evaluation, features, ratings, reports, scoring, stats
from touchline.operators import selection as SEL
from touchline.operators import splits as SP
from touchline.operators import timeline as TL
from touchline.plans import incremental as INC
from touchline.plans import modeling
from touchline.plans.workspace import model_run, workspace
from touchline.schema import BASE_FEATURES, FEATURES, MATCH_COLUMNS
from touchline.session import run_dir
from touchline.sources.bundle import load_bundle
from touchline.sources.tables import distinct_requests, playable_requests

# ---------------------------------------------------------------- landing and cleaning


def ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean match table from landed lines; also writes the quarantine and per-file undated counts."""
    ws = workspace(spark, data_dir)
    m = ws.matches()
    ws.quarantine()
    ws._once("undated_counts", lambda: clean.undated_counts(m))
    return m.select(*MATCH_COLUMNS)


def incomplete_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines whose latest version is not a played match, with the reason (written table)."""
    return workspace(spark, data_dir).quarantine()


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return clean.season_labels(ws.table("result_rows"), ws.table("result_files"))


def parse_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return clean.parse_match_dates(clean.latest_versions(ws.table("result_rows"), ["Date"]))


def standardize_result_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return clean.standardize_result_columns(clean.latest_versions(ws.table("result_rows"), clean.GOAL_TEXT))


def canonical_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return clean.canonical_team_names(ws.table("result_rows"), ws.table("team_aliases"))


def validate_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return clean.validate_season_files(ws.table("result_files"), ws.table("result_rows"))


def results_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return clean.results_quality_report(ws.table("result_rows"), ws.matches(), ws.quarantine())


# ---------------------------------------------------------------- timelines


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.team_matches(workspace(spark, data_dir).matches())


def team_match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timeline(spark, data_dir)


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = TL.match_sequence(_timeline(spark, data_dir))
    return seq.select("source_file", "line_no", "venue", "league", "team", "match_no", "venue_no")


def _rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.with_rolling_stats(TL.match_sequence(_timeline(spark, data_dir)))


TL_KEY = ["source_file", "line_no", "venue", "league", "team", "match_no"]


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir).select(*TL_KEY, "form")


def rolling_goal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir).select(*TL_KEY, "goal_diff")


def win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir).select(*TL_KEY, "streak")


def ewm_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir).select(*TL_KEY, "ewm_08", "ewm_05", "ewm_03")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir).select(*TL_KEY, "momentum")


def _prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.with_prior_stats(TL.match_sequence(_timeline(spark, data_dir)))


def prior_points_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prior(spark, data_dir).select(*TL_KEY, "ppg")


def prior_goal_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prior(spark, data_dir).select(*TL_KEY, "avg_for", "avg_against")


def season_points_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.season_points_per_game(_timeline(spark, data_dir))


def season_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.season_tiers(stats.season_points_per_game(_timeline(spark, data_dir)))


def opponent_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    tm = _timeline(spark, data_dir)
    tiered = stats.opponent_tiers(tm, stats.season_points_per_game(tm))
    return tiered.select(
        "source_file", "line_no", "venue", "league", "season", "team", "opponent", "opponent_ppg", "opponent_tier"
    )


def form_vs_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return features.form_vs_tier(ws.matches(), ws.groups()).select(*TL_KEY, "vs_top", "vs_bottom")


def pre_match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pre_match_form(workspace(spark, data_dir).matches())


def attach_team_features_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return features.attach_team_features_parity(ws.matches(), ws.groups())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    m = workspace(spark, data_dir).matches()
    return stats.head_to_head(m, stats.league_priors(m))


# ---------------------------------------------------------------- ratings


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    e = workspace(spark, data_dir).elo()
    return e.select("source_file", "line_no", "league", "home_team", "away_team", "home_rating", "away_rating")


def current_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return ratings.current_team_ratings(ws.matches(), ws.elo())


# ---------------------------------------------------------------- league and team statistics


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.outcome_distribution(workspace(spark, data_dir).matches())


def league_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.league_priors(workspace(spark, data_dir).matches())


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.home_advantage(workspace(spark, data_dir).matches())


def venue_draw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.venue_draw_rates(workspace(spark, data_dir).matches())


def team_draw_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.team_draw_frequency(stats.venue_draw_rates(workspace(spark, data_dir).matches()))


def match_draw_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    m = workspace(spark, data_dir).matches()
    return stats.match_draw_likelihood(m, stats.team_draw_frequency(stats.venue_draw_rates(m)))


def list_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.list_teams(workspace(spark, data_dir).matches())


def pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pair_summary(workspace(spark, data_dir).matches())


def pair_summary_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pair_summary_parity(workspace(spark, data_dir).matches())


# ---------------------------------------------------------------- features


def build_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 35 leak-free pre-match features of every match (written table)."""
    return workspace(spark, data_dir).features()


def build_match_features_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).features(parity=True)


def league_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return stats.league_feature_medians(features.points_and_form(ws.matches(), ws.groups()))


def approx_league_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return stats.approx_league_feature_medians(features.points_and_form(ws.matches(), ws.groups()))


def league_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.league_feature_means(workspace(spark, data_dir).features())


def team_venue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.team_venue_profile(workspace(spark, data_dir).features())


# ---------------------------------------------------------------- fixtures without a model


def _attrs(spark: SparkSession, data_dir: str, playable: bool = True) -> DataFrame:
    ws = workspace(spark, data_dir)
    req = ws.table("fixture_requests")
    req = playable_requests(req) if playable else distinct_requests(req)
    return scoring.team_attributes(req, ws.table("team_strengths"))


def fixture_team_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attrs(spark, data_dir, playable=False).select(
        "request_id", "league", "home_team", "away_team", "home_strength", "away_strength",
        "home_badge", "away_badge", "known_home", "known_away",
    )


def strength_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.strength_prior(_attrs(spark, data_dir)).select(
        "request_id", "home_strength", "away_strength", "p_home", "p_draw", "p_away", "prediction"
    )


def strength_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.select_features(scoring.strength_features(_attrs(spark, data_dir)), ["request_id"])


def fallback_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free answers to every playable request (written table); same-team requests are counted."""
    ws = workspace(spark, data_dir)
    req = distinct_requests(ws.table("fixture_requests"))
    ws._once(
        "rejected_requests",
        lambda: req.filter(F.col("home_team") == F.col("away_team")).groupBy("league").agg(F.count(F.lit(1)).alias("rejected")),
    )
    return ws._once("fallback_predictions", lambda: scoring.fallback_predictions(_attrs(spark, data_dir)))


def _stand_in_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = _attrs(spark, data_dir)
    pred = scoring.strength_features(scoring.strength_prior(attrs))
    return scoring.explain_predictions(pred, F.lit("GradientBoosting"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explanations of the model-free prediction with the served path's strength features."""
    return _stand_in_explained(spark, data_dir)


def key_factor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.key_factor_rows(_stand_in_explained(spark, data_dir))


def score_all_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = scoring.all_fixtures(workspace(spark, data_dir).table("team_strengths"))
    return scoring.strength_prior(grid).select(
        "league", "home_team", "away_team", "home_strength", "away_strength", "p_home", "p_draw", "p_away", "prediction"
    )


def route_models(spark: SparkSession, data_dir: str) -> DataFrame:
    req = distinct_requests(workspace(spark, data_dir).table("fixture_requests"))
    return scoring.route_models(req).select("request_id", "model_type", "resolved", "model_used")


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    p = scoring.strength_prior(_attrs(spark, data_dir))
    return scoring.apply_overrides(p, ws.table("prob_overrides")).select(
        "request_id", "p_home", "p_draw", "p_away", "prediction", "overridden"
    )


def fixture_draw_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    req = playable_requests(ws.table("fixture_requests"))
    rates = stats.venue_draw_rates(ws.matches())
    return stats.fixture_draw_likelihood(req, rates)


def fixture_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return stats.fixture_pair_history(playable_requests(ws.table("fixture_requests")), ws.matches())


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    req = playable_requests(ws.table("fixture_requests"))
    return features.fixture_features(req, ws.features(), ws.matches())


# ---------------------------------------------------------------- models


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.feature_correlations(workspace(spark, data_dir).features(), list(BASE_FEATURES))


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    corr = SEL.feature_correlations(workspace(spark, data_dir).features(), list(BASE_FEATURES))
    return SEL.prune_correlated(corr, list(BASE_FEATURES))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.chronological_split(workspace(spark, data_dir).features())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.stratified_split(workspace(spark, data_dir).features())


def choose_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.choose_split(workspace(spark, data_dir).features())[0]


def _training_rows(spark: SparkSession, data_dir: str):
    f = workspace(spark, data_dir).features()
    prune = prune_correlated_features(spark, data_dir)
    dropped = {r["feature"] for r in prune.filter("dropped").select("feature").collect()}
    kept = [c for c in BASE_FEATURES if c not in dropped]
    return SP.choose_split(f)[1].filter(F.col("split") == "train"), kept


def binary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, kept = _training_rows(spark, data_dir)
    return SEL.binary_features(train, kept)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, kept = _training_rows(spark, data_dir)
    return SEL.scale_parameters(train, kept, SEL.binary_features(train, kept))


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate and select the outcome model; the bundle is saved when accuracy reaches 0.45."""
    return model_run(workspace(spark, data_dir)).metrics


def _test_predictions(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """The test rows as predicted by one candidate, fitted on its own."""
    return modeling.train_candidate(workspace(spark, data_dir).features(), model).select(
        "source_file", "line_no", "p_home", "p_draw", "p_away", "prediction"
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "gradient_boosting")


def train_subsampled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "xgboost")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.top_features(model_run(workspace(spark, data_dir)))


def _served_bundle(spark: SparkSession, data_dir: str):
    """The saved bundle (None when the selected model did not reach the save threshold)."""
    run = model_run(workspace(spark, data_dir))
    return load_bundle(spark, run.saved_to) if run.saved_to else None


def score_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected model's probabilities for the strength-feature row of each request."""
    run = model_run(workspace(spark, data_dir))
    feats = scoring.strength_features(_attrs(spark, data_dir))
    return modeling.score(run.bundle, feats, ["request_id"], run.bundle.selected).select(
        "request_id", "p_home", "p_draw", "p_away", "prediction"
    )


def predict_fixtures_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-based features of each request scored by the saved bundle's selected model."""
    ws = workspace(spark, data_dir)
    bundle = _served_bundle(spark, data_dir) or model_run(ws).bundle
    req = playable_requests(ws.table("fixture_requests"))
    feats = features.fixture_features(req, ws.features(), ws.matches())
    scored = modeling.score(bundle, feats, ["request_id"], bundle.selected)
    return req.select("request_id", "league", "home_team", "away_team").join(scored, "request_id").select(
        "request_id", "league", "home_team", "away_team", "p_home", "p_draw", "p_away", "prediction",
        F.lit(bundle.selected).alias("model_used"),
    )


OVERRIDE_MODEL = "Direct Probability Override"
OVERRIDE_TEXT = "Prediction made using data override for known matchup"


def serve_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's answers: routing, overrides, model scoring with adjustments, fallback (written table)."""
    ws = workspace(spark, data_dir)
    bundle = _served_bundle(spark, data_dir)
    available = bundle.available if bundle else []
    req = playable_requests(ws.table("fixture_requests"))
    routed = scoring.route_models(req, available)
    attrs = scoring.strength_features(scoring.team_attributes(routed, ws.table("team_strengths")))
    attrs = attrs.persist()

    fallback = scoring.fallback_predictions(attrs.filter(F.col("resolved") == "fallback"))
    modelled = attrs.filter(F.col("resolved") != "fallback")
    overrides = ws.table("prob_overrides")
    marked = scoring.apply_overrides(modelled.withColumns({"p_home": F.lit(None).cast("double"), "p_draw": F.lit(None).cast("double"), "p_away": F.lit(None).cast("double")}), overrides)
    overridden = marked.filter("overridden")
    to_score = marked.filter(~F.col("overridden")).drop("p_home", "p_draw", "p_away", "prediction", "overridden")

    branches = []
    keep = [
        "request_id", "league", "home_team", "away_team", "home_strength", "away_strength",
        "rating_diff", "home_form", "away_form", "model_used",
    ]
    for name in available:
        part = to_score.filter(F.col("resolved") == name)
        branches.append(modeling.score(bundle, part, keep, name).drop("prediction"))
    cols = ["request_id", "league", "home_team", "away_team"]
    out_parts = [fallback]
    if branches:
        scored_all = branches[0]
        for b in branches[1:]:
            scored_all = scored_all.unionByName(b)
        adjusted = scoring.cap_draw_probability(scoring.correct_upsets(scored_all))
        out_parts.append(
            adjusted.select(
                *cols,
                F.col("p_home").alias("home_win_probability"),
                F.col("p_draw").alias("draw_probability"),
                F.col("p_away").alias("away_win_probability"),
                scoring.argmax_label(F.col("p_home"), F.col("p_draw"), F.col("p_away")).alias("prediction"),
                "model_used",
                scoring.model_key_factors(F.col("model_used")).alias("key_factors"),
            )
        )
    out_parts.append(
        overridden.select(
            *cols,
            F.col("p_home").alias("home_win_probability"),
            F.col("p_draw").alias("draw_probability"),
            F.col("p_away").alias("away_win_probability"),
            "prediction",
            F.lit(OVERRIDE_MODEL).alias("model_used"),
            scoring.model_key_factors(F.lit(OVERRIDE_MODEL), F.lit(OVERRIDE_TEXT)).alias("key_factors"),
        )
    )
    result = out_parts[0]
    for p in out_parts[1:]:
        result = result.unionByName(p)
    written = ws._once("served_predictions", lambda: result)
    attrs.unpersist()
    return written


# ---------------------------------------------------------------- incremental upkeep

UPSERT_START = "2026-01-01"


def _replay(spark: SparkSession, data_dir: str, on_batch=None) -> str:
    """Load the clean table as of UPSERT_START, then merge one loaded_at day at a time."""
    ws = workspace(spark, data_dir)
    rows = ws.result_rows()
    aliases = clean.alias_dimension(ws.table("team_aliases")).persist()
    state = run_dir(spark, "upsert")
    start = F.lit(UPSERT_START).cast("timestamp")
    touched = INC.merge_batch(spark, state, rows.filter(F.col("loaded_at") < start), aliases)
    if on_batch is not None and touched:
        on_batch(state, touched)
    later = rows.filter(F.col("loaded_at") >= start).withColumn("_day", F.to_date("loaded_at")).persist()
    for day, parts in INC.load_days(rows, UPSERT_START).items():
        batch = later.filter(F.col("_day") == F.lit(day)).drop("_day")
        touched = INC.merge_batch(spark, state, batch, aliases, parts)
        if on_batch is not None and touched:
            on_batch(state, touched)
    later.unpersist()
    aliases.unpersist()
    return state


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table kept current by daily merges of new and corrected lines."""
    state = _replay(spark, data_dir)
    return INC.current_matches(spark, state)


def refresh_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table refreshed after every daily merge, rewriting only the touched leagues."""
    def on_batch(state: str, touched: list[str]) -> None:
        elo = INC.refresh_ratings(spark, state, touched)
        INC.refresh_leagues(spark, state, "features", touched, lambda m: features.build_match_features(m, elo=elo))

    state = _replay(spark, data_dir, on_batch)
    return INC.derived_table(spark, state, "features").select(*features.MATCH_HEAD, *FEATURES)


# ---------------------------------------------------------------- reports


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.league_table(_timeline(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    played = features.deal_out(ws.matches(), ws.groups(), features.PLAYED)
    rated = features.deal_out(ws.elo(), ws.groups(), [*features.LINE, "home_rating", "away_rating", "home_after", "away_after"])
    return features.of_leagues(reports.rating_history(TL.team_matches(played), rated))


def fixture_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return reports.fixture_requests_report(ws.table("fixture_requests"), ws.table("team_strengths"))


def suggest_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return reports.suggest_team_aliases(ws.matches(), ws.table("fixture_requests"), ws.table("team_aliases"))


def requested_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.requested_team_history(workspace(spark, data_dir).table("fixture_requests"), _timeline(spark, data_dir))


def team_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return reports.team_selection(stats.list_teams(ws.matches()), ws.table("team_strengths"))


def project_final_table(spark: SparkSession, data_dir: str, season: str = "2025-2026", day: str = "2026-01-01") -> DataFrame:
    ws = workspace(spark, data_dir)
    return reports.project_final_table(ws.matches(), ws.table("team_strengths"), season, day)


def contradictory_results(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return reports.contradictory_results(ws.matches(), clean.latest_versions(ws.result_rows(), ["HTHG", "HTAG"]))


def refresh_team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The renewed strengths, written as a table with the columns of ``team_strengths``."""
    ws = workspace(spark, data_dir)
    return ws._once("refreshed_strengths", lambda: reports.refresh_team_strengths(ws.matches(), current_team_ratings(spark, data_dir), ws.table("team_strengths")))


# ---------------------------------------------------------------- how good the predictions were


def grade_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answered request against its match; also writes each league's accuracy."""
    ws = workspace(spark, data_dir)
    asked = playable_requests(ws.table("fixture_requests")).select("request_id", "requested_at")
    graded = ws._once("graded", lambda: accuracy.grade_predictions(fallback_predictions(spark, data_dir).join(asked, "request_id"), ws.matches()))
    ws._once("graded_accuracy", lambda: accuracy.graded_accuracy(graded))
    return graded


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every trained model on the test rows."""
    return evaluation.classification_report(model_run(workspace(spark, data_dir)).predictions)


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.calibration_report(model_run(workspace(spark, data_dir)).predictions)


def compare_with_market(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    odds = clean.latest_versions(ws.result_rows(), ["AvgH", "AvgD", "AvgA"])
    return accuracy.compare_with_market(model_run(ws).predictions, odds)

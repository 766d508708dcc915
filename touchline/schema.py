"""Column names, feature order, defaults and explicit input schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a landed season file line, after the three bookkeeping columns.
RESULT_TEXT_COLUMNS = [
    "Div", "Date", "Time", "HomeTeam", "AwayTeam",
    "FTHG", "FTAG", "FTR", "HG", "AG", "Res",
    "HTHG", "HTAG", "HTR", "Referee",
    "HS", "AS", "HST", "AST", "HY", "AY", "HR", "AR",
    "KBH", "KBD", "KBA", "NVH", "NVD", "NVA",
    "TQH", "TQD", "TQA", "ZOH", "ZOD", "ZOA",
    "MaxH", "MaxD", "MaxA", "AvgH", "AvgD", "AvgA",
]

RESULT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RESULT_TEXT_COLUMNS]
)

RESULT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("league", T.StringType(), False),
        T.StructField("season_code", T.StringType(), False),
        T.StructField("header", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampType(), False),
    ]
)

FIXTURE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("league", T.StringType(), False),
        T.StructField("home_team", T.StringType(), False),
        T.StructField("away_team", T.StringType(), False),
        T.StructField("model_type", T.StringType(), True),
        T.StructField("channel", T.StringType(), False),
    ]
)

TEAM_STRENGTHS_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType(), False),
        T.StructField("team", T.StringType(), False),
        T.StructField("strength", T.IntegerType(), False),
        T.StructField("badge_url", T.StringType(), True),
    ]
)

TEAM_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType(), False),
        T.StructField("alias", T.StringType(), False),
        T.StructField("team", T.StringType(), False),
    ]
)

PROB_OVERRIDES_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType(), False),
        T.StructField("home_team", T.StringType(), False),
        T.StructField("away_team", T.StringType(), False),
        T.StructField("p_home", T.DoubleType(), False),
        T.StructField("p_draw", T.DoubleType(), False),
        T.StructField("p_away", T.DoubleType(), False),
    ]
)

TABLE_SCHEMAS = {
    "result_rows": RESULT_ROWS_SCHEMA,
    "result_files": RESULT_FILES_SCHEMA,
    "fixture_requests": FIXTURE_REQUESTS_SCHEMA,
    "team_strengths": TEAM_STRENGTHS_SCHEMA,
    "team_aliases": TEAM_ALIASES_SCHEMA,
    "prob_overrides": PROB_OVERRIDES_SCHEMA,
}

# A landed file must carry these; the last three may come as HG, AG, Res instead.
REQUIRED_COLUMNS = [
    ("HomeTeam", None),
    ("AwayTeam", None),
    ("FTHG", "HG"),
    ("FTAG", "AG"),
    ("FTR", "Res"),
]

# Columns of the clean match table.
MATCH_COLUMNS = [
    "source_file", "line_no", "match_id", "loaded_at", "league", "season",
    "match_date", "home_team", "away_team", "home_goals", "away_goals", "result",
]

# Total order of matches within a league.
MATCH_ORDER = ["match_date", "season", "source_file", "line_no"]

MATCH_KEY = ["source_file", "line_no"]

# The 35 features in model order: the first 26 are the trained base set.
FEATURES = [
    "home_ppg", "away_ppg",
    "home_rating", "away_rating", "rating_diff",
    "home_form", "away_form", "form_diff",
    "draw_likelihood", "closely_matched", "similar_form",
    "home_avg_for", "home_avg_against", "away_avg_for", "away_avg_against",
    "home_goal_diff", "away_goal_diff",
    "h2h_home_rate", "h2h_away_rate", "h2h_draw_rate", "h2h_avg_goals",
    "home_streak", "away_streak",
    "home_advantage",
    "home_last_win", "away_last_win",
    "home_ewm_form", "away_ewm_form",
    "home_vs_top", "home_vs_bottom", "away_vs_top", "away_vs_bottom",
    "home_momentum", "away_momentum", "momentum_diff",
]
BASE_FEATURES = FEATURES[:26]
INT_FEATURES = {
    "closely_matched", "similar_form", "home_streak", "away_streak",
    "home_last_win", "away_last_win",
}

# Fill values for missing features (ppg and form use the league median).
FILL_CONSTANTS = {
    "home_rating": 1500.0, "away_rating": 1500.0,
    "home_avg_for": 1.5, "home_avg_against": 1.0,
    "away_avg_for": 1.2, "away_avg_against": 1.5,
    "home_goal_diff": 0.0, "away_goal_diff": 0.0,
    "home_streak": 0, "away_streak": 0,
    "home_vs_top": 1.0, "away_vs_top": 0.5,
    "home_vs_bottom": 2.0, "away_vs_bottom": 1.5,
    "home_momentum": 0.0, "away_momentum": 0.0,
}

# Class labels in the model's alphabetical encoding A=0, D=1, H=2.
CLASS_ORDER = ["A", "D", "H"]

CANDIDATE_MODELS = ["random_forest", "gradient_boosting", "xgboost"]
ALL_MODELS = CANDIDATE_MODELS + ["ensemble"]

# Display names the service reports for each resolved model.
MODEL_DISPLAY_NAMES = {
    "gradient_boosting": "GradientBoosting",
    "random_forest": "RandomForest",
    "xgboost": "XGBoost",
    "ensemble": "BalancedEnsemble",
    "fallback": "Fallback Strength Model",
}

DEFAULT_STRENGTH = 50
PLACEHOLDER_BADGE = "/api/placeholder/80/80"

"""A nine-match league with hand-worked expected values (ratings, timelines, tiers)."""

import datetime

from pyspark.sql import types as T

GAMES = [
    (1, "Ash", "Birch", 2, 0, "H"),
    (2, "Cedar", "Elm", 1, 1, "D"),
    (3, "Cedar", "Ash", 0, 1, "A"),
    (4, "Birch", "Elm", 3, 1, "H"),
    (5, "Ash", "Elm", 2, 2, "D"),
    (6, "Birch", "Cedar", 0, 1, "A"),
    (7, "Birch", "Ash", 1, 0, "H"),
    (8, "Elm", "Cedar", 0, 2, "A"),
    (9, "Ash", "Birch", 3, 1, "H"),
]

SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
        T.StructField("result", T.StringType()),
    ]
)


def matches(spark, league="L1"):
    rows = [
        (
            f"landing/2223/{league}/{league}.csv", i, i, datetime.datetime(2025, 7, 1),
            league, "2022-2023", datetime.date(2022, 8, i), h, a, hg, ag, r,
        )
        for i, h, a, hg, ag, r in GAMES
    ]
    return spark.createDataFrame(rows, SCHEMA)

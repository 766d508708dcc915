"""Batches of landed lines: corrections, withdrawn results, replays and leagues that lose all matches."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from touchline.operators import clean, features, ratings
from touchline.schema import RESULT_ROWS_SCHEMA


def _rows(spark, lines):
    """Landed lines (league, line, day loaded, home, away, home goals, away goals), made up for the test."""
    columns = RESULT_ROWS_SCHEMA.fieldNames()
    out = []
    for league, line, day, home, away, hg, ag in lines:
        row = dict.fromkeys(columns)
        result = None if hg is None else "H" if hg > ag else "A" if hg < ag else "D"
        row |= {
            "source_file": f"landing/2526/{league}/{league}.csv", "line_no": line, "loaded_at": datetime.datetime(2026, 1, day),
            "Div": league, "Date": f"{line:02d}/09/2025", "HomeTeam": home, "AwayTeam": away,
            "FTHG": None if hg is None else str(hg), "FTAG": None if ag is None else str(ag), "FTR": result,
        }
        out.append(tuple(row[c] for c in columns))
    return spark.createDataFrame(out, RESULT_ROWS_SCHEMA)


BATCHES = [
    [("L1", 1, 1, "Ash", "Birch", 2, 0), ("L1", 2, 1, "Birch", "Ash", None, None), ("L2", 1, 1, "Fir", "Gorse", 1, 1), ("L3", 1, 1, "Oak", "Pine", 0, 1)],
    # The unplayed line gets its score, an earlier score is corrected, and the only match of L2 is withdrawn.
    [("L1", 2, 2, "Birch", "Ash", 1, 3), ("L1", 1, 2, "Ash", "Birch", 2, 2), ("L2", 1, 2, "Fir", "Gorse", None, None)],
]


def test_ratings_continue_from_the_first_change(spark):
    rng = random.Random(6)
    teams = ["Ash", "Birch", "Cedar", "Elm", None]
    made = [(league, line, 1, *rng.sample(teams, 2), rng.randrange(4), rng.randrange(4)) for league in ("L1", "L2", "L3") for line in range(1, 29)]
    aliases = spark.createDataFrame([], "league string, alias string, team string")
    matches = lambda lines: clean.clean_matches(_rows(spark, lines), aliases)
    stored = ratings.rerate(matches(made)).checkpoint()
    # One league has a corrected score and a withdrawn match, one a new match at the start, one no change.
    changed = [(*r[:5], 3, 0) if r[:2] == ("L1", 20) else r for r in made if r[:2] not in {("L1", 25), ("L2", 1)}]
    again = ratings.rerate(matches(changed + [("L2", 1, 2, "Elm", "Ash", 0, 0)]), stored)
    full = ratings.elo_ratings(matches(changed + [("L2", 1, 2, "Elm", "Ash", 0, 0)]))
    assert sorted(map(tuple, again.select(*full.columns).collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    # Ratings before the first change are taken over, not worked out again.
    marked = stored.withColumn("home_rating", F.when(F.col("home_rating").isNotNull(), -1.0))
    rated = [r for r in ratings.rerate(matches(changed), marked).collect() if r.home_rating is not None]
    assert {(r.league, r.line_no) for r in rated if r.home_rating == -1} == {(r.league, r.line_no) for r in rated if r.league == "L3" or (r.league == "L1" and r.line_no < 20)}

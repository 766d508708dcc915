"""Elo ratings: a sequential fold over each league's matches in match order.

Elo is not a window function: every update reads both teams' current
ratings, so a league's history must be folded in order.  Two things keep it
distributed and memory-bounded at any scale:

1. **Independent groups.**  Teams that never meet, directly or through a
   chain of opponents, never influence each other's ratings.  The connected
   groups of the (league, team) match graph are found with a Spark
   label-propagation loop over distinct pairings (a small table), and each
   group is folded on its own.  A multi-group feed thus splits into its
   groups instead of landing in one task.
2. **Streaming fold.**  Rows are hash-partitioned by league and group and
   sorted within partitions (a spilling sort), then folded by
   ``mapInPandas`` batch by batch.  The only state held is one rating per
   team, never the group's rows.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.timeline import match_order

START = 1500.0
K_FACTOR = 32.0
HOME_BONUS = 100.0

# The fold runs on executors: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_SCHEMA = (
    "source_file string, line_no int, league string, home_team string, away_team string, "
    "home_rating double, away_rating double, home_after double, away_after double"
)


def team_groups(matches: DataFrame) -> DataFrame:
    """Connected groups of teams within each league: (league, team, grp).

    ``grp`` is the smallest team name of the group.  Min-label propagation over
    the distinct pairings.  After each round every team also takes the label of
    the team that it is labelled with, so that long chains of opponents need
    few rounds; the loop ends when no label changes.
    """
    pairs = (
        matches.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
        .select("league", F.col("home_team").alias("a"), F.col("away_team").alias("b"))
        .distinct()
    )
    edges = pairs.union(pairs.select("league", F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = edges.checkpoint()
    labels = edges.select("league", F.col("a").alias("team")).distinct().withColumn("grp", F.col("team")).checkpoint()
    while True:
        offered = edges.join(labels.withColumnRenamed("team", "b"), ["league", "b"]).select(
            "league", F.col("a").alias("team"), "grp"
        )
        nearer = labels.union(offered).groupBy("league", "team").agg(F.min("grp").alias("grp"))
        jump = nearer.select("league", F.col("team").alias("grp"), F.col("grp").alias("further"))
        updated = nearer.join(jump, ["league", "grp"]).select("league", "team", F.col("further").alias("grp")).checkpoint()
        changed = updated.join(labels.withColumnRenamed("grp", "old"), ["league", "team"]).where("grp != old")
        if changed.isEmpty():
            return labels
        labels = updated


# More teams than this are looked up by a shuffled join.
FEW_TEAMS = 500_000


def by_group(matches: DataFrame, groups: DataFrame) -> DataFrame:
    """The matches with ``circle``, which is equal for all matches of teams that ever meet.

    It is the league, followed on a new line by the group where a league has several.
    """
    ends = Window.partitionBy("league")
    several = groups.where(F.col("league").isNotNull()).withColumns({"_a": F.min("grp").over(ends), "_z": F.max("grp").over(ends)}).where("_a != _z")
    several = several.select("league", F.col("team").alias("_team"), F.col("grp").alias("_grp"))
    if several.limit(FEW_TEAMS + 1).count() <= FEW_TEAMS:
        several = F.broadcast(several)
    named = matches.withColumn("_team", F.coalesce("home_team", "away_team")).join(several, ["league", "_team"], "left")
    return named.withColumn("circle", F.concat_ws("\n", "league", "_grp")).drop("_team", "_grp")


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted rows into pre- and post-match ratings; state is one rating per team."""
    ratings: dict[tuple[str, str], float] = {}
    for pdf in batches:
        n = len(pdf)
        home_pre = [0.0] * n
        away_pre = [0.0] * n
        home_post = [0.0] * n
        away_post = [0.0] * n
        leagues = pdf["league"].tolist()
        homes = pdf["home_team"].tolist()
        aways = pdf["away_team"].tolist()
        scores = pdf["score"].tolist()
        home_start, away_start = pdf["home_start"].tolist(), pdf["away_start"].tolist()
        for i in range(n):
            hk = (leagues[i], homes[i])
            ak = (leagues[i], aways[i])
            rh = ratings.get(hk, home_start[i])
            ra = ratings.get(ak, away_start[i])
            expected = 1.0 / (1.0 + 10.0 ** ((ra - (rh + HOME_BONUS)) / 400.0))
            delta = K_FACTOR * (scores[i] - expected)
            home_pre[i], away_pre[i] = rh, ra
            rh, ra = rh + delta, ra - delta
            ratings[hk], ratings[ak] = rh, ra
            home_post[i], away_post[i] = rh, ra
        yield pd.DataFrame(
            {
                "source_file": pdf["source_file"],
                "line_no": pdf["line_no"],
                "league": pdf["league"],
                "home_team": pdf["home_team"],
                "away_team": pdf["away_team"],
                "home_rating": home_pre,
                "away_rating": away_pre,
                "home_after": home_post,
                "away_after": away_post,
            }
        )


def elo_ratings(
    matches: DataFrame, groups: DataFrame | None = None, partitions: int | None = None, start: DataFrame | None = None
) -> DataFrame:
    """Pre-match (``home_rating``, ``away_rating``) and post-match ratings of every match.

    Each team starts at 1500, or at its rating in ``start`` (league, team, rating).
    E = 1 / (1 + 10^((away - (home + 100)) / 400)); the home side gains 32 (S - E) and the away side loses as much, S being
    1, 0.5 or 0 for H, D, A.  A row with a null team gets null ratings and
    changes nothing.
    """
    if groups is None:
        groups = team_groups(matches)
    known = F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    cols = ["source_file", "line_no", "league", "season", "match_date", "home_team", "away_team", "result"]
    begun = matches.filter(known).select(*cols)
    for side in ("home", "away"):
        if start is None:
            begun = begun.withColumn(f"{side}_start", F.lit(START))
        else:
            own = start.select("league", F.col("team").alias(f"{side}_team"), F.col("rating").alias(f"{side}_start"))
            begun = begun.join(own, ["league", f"{side}_team"], "left").fillna(START, [f"{side}_start"])
    circled = by_group(begun, groups)
    rated = (
        (circled.repartition("circle") if partitions is None else circled.repartition(partitions, "circle"))
        .sortWithinPartitions("circle", *match_order())
        .withColumn("score", F.when(F.col("result") == "H", 1.0).when(F.col("result") == "A", 0.0).otherwise(0.5))
        .select("source_file", "line_no", "league", "home_team", "away_team", "score", "home_start", "away_start")
        .mapInPandas(_fold, ELO_SCHEMA)
    )
    unrated = matches.filter(~known).select(
        "source_file",
        "line_no",
        "league",
        "home_team",
        "away_team",
        *[F.lit(None).cast("double").alias(c) for c in ("home_rating", "away_rating", "home_after", "away_after")],
    )
    return rated.unionByName(unrated)


# What a match's rating depends on; stored with it, so that changes are seen.
BASIS = ["source_file", "line_no", "league", "season", "match_date", "home_team", "away_team", "result"]


def rerate(matches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Elo ratings of all ``matches``, keeping those of ``stored`` that no change can have touched.

    ``stored`` is an earlier result of this function.  In each league, matches
    before the first new, changed or withdrawn one keep their ratings, and the
    others are rated again from where their teams then stood.  The result equals
    a full rating.
    """
    basis = matches.select(*BASIS)
    if stored is None:
        return basis.join(elo_ratings(basis).drop("league", "home_team", "away_team"), ["source_file", "line_no"])
    place = F.struct(F.coalesce("match_date", F.lit("9999-12-31").cast("date")).alias("d"), "season", "source_file", "line_no")
    before = stored.select(*BASIS)
    changed = basis.exceptAll(before).union(before.exceptAll(basis))
    first = changed.groupBy("league").agg(F.min(place).alias("first"))
    kept = stored.join(first, "league", "left").where(F.col("first").isNull() | (place < F.col("first"))).drop("first")
    later = basis.join(first, "league").where(place >= F.col("first")).drop("first").checkpoint()
    stood = kept.select(
        "league", place.alias("place"),
        F.inline(F.array(*(F.struct(F.col(f"{v}_team").alias("team"), F.col(f"{v}_after").alias("rating"), F.lit(v).alias("venue")) for v in ("home", "away")))),
    ).where("team is not null and rating is not null")
    start = stood.groupBy("league", "team").agg(F.max_by("rating", F.struct("place", F.expr("venue = 'away'"))).alias("rating"))
    rated = elo_ratings(later, start=start).drop("league", "home_team", "away_team")
    return kept.unionByName(later.join(rated, ["source_file", "line_no"]))


def current_team_ratings(matches: DataFrame, elo: DataFrame) -> DataFrame:
    """Each team's rating after its latest match, matches played and league rank."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_after").alias("rating")),
        F.struct(F.col("away_team").alias("team"), F.col("away_after").alias("rating")),
    )
    per_side = (
        matches.select("source_file", "line_no", "season", "match_date")
        .join(elo, ["source_file", "line_no"])
        .select("league", "season", "match_date", "source_file", "line_no", F.inline(sides))
        .filter(F.col("team").isNotNull())
    )
    order_key = F.struct(
        F.col("match_date").isNull().alias("undated"),
        "match_date",
        "season",
        "source_file",
        "line_no",
    )
    rated_key = F.when(F.col("rating").isNotNull(), order_key)
    latest = per_side.groupBy("league", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.max_by("match_date", order_key).alias("last_match_date"),
        F.coalesce(F.max_by("rating", rated_key), F.lit(START)).alias("rating"),
    )
    by_rating = Window.partitionBy("league").orderBy(F.col("rating").desc())
    return latest.select(
        "league", "team", "rating", "matches", "last_match_date", F.rank().over(by_rating).cast("int").alias("rank")
    )

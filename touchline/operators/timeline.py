"""Per-team timelines and the rolling statistics computed over them.

A team's timeline is its rows of :func:`team_matches` in match order
(``match_date`` with nulls last, then season, source_file, line_no), over
all seasons of its league.  Every statistic here is a window over the same
partitioning (league, team) and ordering, so Spark computes them with one
shuffle and one sort.  A team's timeline is bounded by the calendar (one
team plays at most a few matches a day), so no window partition can grow
with the number of leagues or feeds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEAM = ["league", "team"]


def match_order(prefix: str = "") -> list[Column]:
    """The total match order within a league."""
    return [
        F.col(prefix + "match_date").asc_nulls_last(),
        F.col(prefix + "season").asc_nulls_last(),
        F.col(prefix + "source_file").asc_nulls_last(),
        F.col(prefix + "line_no").asc_nulls_last(),
    ]


def team_window() -> Window:
    return Window.partitionBy(*TEAM).orderBy(*match_order())


def last(n: int) -> Window:
    """The team's last ``n`` rows ending at and including the current one."""
    return team_window().rowsBetween(1 - n, 0)


def before() -> Window:
    """All of the team's rows strictly before the current one."""
    return team_window().rowsBetween(Window.unboundedPreceding, -1)


def team_matches(matches: DataFrame) -> DataFrame:
    """Two rows per match, one from each side's view; a side with a null team is left out."""

    def side(venue: str, team: str, opponent: str, gf: str, ga: str, win: str, loss: str) -> Column:
        outcome = F.when(F.col("result") == win, F.lit("W")).when(F.col("result") == loss, F.lit("L")).otherwise(F.lit("D"))
        return F.struct(
            F.lit(venue).alias("venue"),
            F.col(team).alias("team"),
            F.col(opponent).alias("opponent"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            outcome.alias("outcome"),
        )

    sides = F.array(
        side("home", "home_team", "away_team", "home_goals", "away_goals", "H", "A"),
        side("away", "away_team", "home_team", "away_goals", "home_goals", "A", "H"),
    )
    return (
        matches.select("source_file", "line_no", "league", "season", "match_date", F.inline(sides))
        .filter(F.col("team").isNotNull())
        .withColumn("points", F.when(F.col("outcome") == "W", 3).when(F.col("outcome") == "D", 1).otherwise(0))
        .select(
            "source_file", "line_no", "venue", "league", "season", "match_date",
            "team", "opponent", "goals_for", "goals_against", "outcome", "points",
        )
    )


def match_sequence(tm: DataFrame) -> DataFrame:
    """Number each team's rows overall (``match_no``) and per venue (``venue_no``), from 1."""
    venue_window = Window.partitionBy("league", "team", "venue").orderBy(*match_order())
    return tm.withColumn("match_no", F.row_number().over(team_window())).withColumn(
        "venue_no", F.row_number().over(venue_window)
    )


def ewm_depth(alpha: float, tolerance: float = 1e-16) -> int:
    """Rows needed so that older terms weigh less than ``tolerance`` of the total."""
    return math.ceil(math.log(tolerance) / math.log(1.0 - alpha))


def with_ewm_points(seq: DataFrame, alphas: dict[str, float]) -> DataFrame:
    """Add normalised exponentially weighted means of points, newest weight 1, then (1 - alpha)^i.

    The sums over 1, 2, 4 and so on rows each add up two of the last kind, and a
    row's :func:`ewm_depth` rows are put together from them, so that no history is gathered.
    """
    points = F.col("points").cast("double")
    out = seq.withColumns({c: points if c.startswith("_") else F.lit(0.0) for name in alphas for c in (name, f"_{name}")})
    rows = 1
    while open_ := {name: a for name, a in alphas.items() if rows <= ewm_depth(a)}:
        step = {}
        for name, a in open_.items():
            older = lambda n: (1.0 - a) ** n * F.coalesce(F.lag(f"_{name}", n).over(team_window()), F.lit(0.0))
            if ewm_depth(a) & rows:
                step[name] = F.col(name) + older(ewm_depth(a) % rows)
            step[f"_{name}"] = F.col(f"_{name}") + older(rows)
        out = out.withColumns(step)
        rows *= 2
    total = lambda a: (1.0 - F.pow(F.lit(1.0 - a), F.least("match_no", F.lit(ewm_depth(a))))) / a
    return out.withColumns({name: F.col(name) / total(a) for name, a in alphas.items()}).drop(*(f"_{name}" for name in alphas))


def with_rolling_stats(seq: DataFrame) -> DataFrame:
    """Add the rolling statistics, each including the current match.

    form (points over the last five), goal_diff (goal difference over the
    last five), streak (consecutive wins ending here), ewm_08/05/03
    (exponential form), momentum (last-three minus last-ten mean points,
    null for a team's first two matches).
    """
    not_win_no = F.max(F.when(F.col("outcome") != "W", F.col("match_no"))).over(
        team_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_ewm_points(seq, {"ewm_08": 0.8, "ewm_05": 0.5, "ewm_03": 0.3}).withColumns(
        {
            "form": F.sum("points").over(last(5)).cast("int"),
            "goal_diff": F.sum(F.col("goals_for") - F.col("goals_against")).over(last(5)).cast("int"),
            "streak": (F.col("match_no") - F.coalesce(not_win_no, F.lit(0))).cast("int"),
            "momentum": F.when(
                F.col("match_no") >= 3,
                F.avg("points").over(last(3)) - F.avg("points").over(last(10)),
            ),
        }
    )


def with_prior_stats(seq: DataFrame) -> DataFrame:
    """Add pre-match averages over all earlier rows: ppg (0 on debut), avg_for and avg_against.

    With no earlier row, avg_for/avg_against are 1.5/1.0 at home and 1.0/1.5 away.
    """
    home = F.col("venue") == "home"
    return seq.withColumns(
        {
            "ppg": F.coalesce(F.avg("points").over(before()), F.lit(0.0)),
            "avg_for": F.coalesce(
                F.avg("goals_for").over(before()), F.when(home, F.lit(1.5)).otherwise(F.lit(1.0))
            ),
            "avg_against": F.coalesce(
                F.avg("goals_against").over(before()), F.when(home, F.lit(1.0)).otherwise(F.lit(1.5))
            ),
        }
    )


def with_tier_form(tiered: DataFrame, n: int = 3) -> DataFrame:
    """Mean points against top and bottom opponents among the last ``n`` rows of any kind."""
    return tiered.withColumns(
        {
            "vs_top": F.avg(F.when(F.col("opponent_tier") == "top", F.col("points"))).over(last(n)),
            "vs_bottom": F.avg(F.when(F.col("opponent_tier") == "bottom", F.col("points"))).over(last(n)),
        }
    )


def previous(col: str) -> Column:
    """The value of ``col`` at the team's previous row (null on debut)."""
    return F.lag(col, 1).over(team_window())


def sides_to_matches(tm: DataFrame, columns: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Pivot per-side values to one row per match as ``home_<c>`` and ``away_<c>``.

    A single aggregation keyed by the match line, instead of one join per side.
    ``keys`` are kept too; where rows lie together by them, nothing is shuffled.
    """
    aggs = []
    for c in columns:
        aggs.append(F.max(F.when(F.col("venue") == "home", F.col(c))).alias("home_" + c))
        aggs.append(F.max(F.when(F.col("venue") == "away", F.col(c))).alias("away_" + c))
    return tm.groupBy(*keys, "source_file", "line_no").agg(*aggs)


def parity_alignment(seq_stats: DataFrame, columns: list[str], own: tuple[str, ...] = ()) -> DataFrame:
    """The k-th venue row of a team takes the values of the team's k-th row overall.

    Returns one row per timeline row (source_file, line_no, venue) with the
    aligned ``columns`` and the row's ``own`` ones.  A self equi-join on (league, team, venue_no = match_no).
    """
    left = seq_stats.select("source_file", "line_no", "venue", "league", "team", "venue_no", *own)
    right = seq_stats.select(
        "league", "team", F.col("match_no").alias("venue_no"), *[F.col(c).alias("_k_" + c) for c in columns]
    )
    joined = left.join(right, ["league", "team", "venue_no"], "left")
    return joined.select("source_file", "line_no", "venue", *own, *[F.col("_k_" + c).alias(c) for c in columns])

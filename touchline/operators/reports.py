"""Tables for people: standings, rating charts, request statistics and team lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ratings import START
from touchline.operators.scoring import strength_probabilities, team_attributes
from touchline.operators.timeline import match_sequence, team_window
from touchline.schema import PLACEHOLDER_BADGE

MATCH_LINE = ["source_file", "line_no"]


def league_table(timeline: DataFrame) -> DataFrame:
    """Standings of every league and season; teams equal on points and goal difference share a position."""
    won = lambda outcome: F.count_if(F.col("outcome") == outcome)
    table = timeline.groupBy("league", "season", "team").agg(
        F.count("*").alias("matches"), won("W").alias("wins"), won("D").alias("draws"), won("L").alias("losses"),
        F.sum(F.col("goals_for") - F.col("goals_against")).cast("long").alias("goal_diff"),
    ).withColumn("points", 3 * F.col("wins") + F.col("draws"))
    best_first = Window.partitionBy("league", "season").orderBy(F.desc("points"), F.desc("goal_diff"))
    return table.withColumn("position", F.rank().over(best_first)).select(
        "league", "season", "team", "position", "matches", "wins", "draws", "losses", "goal_diff", "points"
    )


def rating_history(timeline: DataFrame, elo: DataFrame) -> DataFrame:
    """Every team's rating after each match and the change it brought.

    A match without a known opponent is not rated: the rating stays.  Where both
    tables are dealt out by league, nothing is shuffled.
    """
    side = lambda venue: F.struct(F.lit(venue).alias("venue"), F.col(f"{venue}_rating").alias("before"), F.col(f"{venue}_after").alias("after"))
    rated = elo.select("league", *MATCH_LINE, F.inline(F.array(side("home"), side("away"))))
    known = F.col("opponent").isNotNull()
    so_far = team_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = match_sequence(timeline).join(rated, ["league", *MATCH_LINE, "venue"], "left")
    return joined.withColumns(
        {
            "rating": F.coalesce(F.last(F.when(known, F.col("after")), ignorenulls=True).over(so_far), F.lit(START)),
            "change": F.coalesce(F.when(known, F.col("after") - F.col("before")), F.lit(0.0)),
        }
    ).select(*MATCH_LINE, "venue", "league", "season", "match_date", "team", "match_no", "rating", "change")


def fixture_requests_report(requests: DataFrame, strengths: DataFrame) -> DataFrame:
    """Requests per league and channel, with retries, requests for one team twice, and those naming a team without a strength."""
    copies = requests.groupBy("request_id", "league", "channel", "home_team", "away_team").agg(F.count("*").alias("copies"))
    known = strengths.select("league", "team").distinct()
    home, away = (known.select("league", F.col("team").alias(f"{v}_team"), F.lit(True).alias(f"{v}_known")) for v in ("home", "away"))
    named = copies.join(home, ["league", "home_team"], "left").join(away, ["league", "away_team"], "left")
    same = F.col("home_team") == F.col("away_team")
    unknown = F.col("home_known").isNull() | F.col("away_known").isNull()
    return named.groupBy("league", "channel").agg(
        F.count("*").alias("requests"), F.sum(F.col("copies") - 1).alias("retried_copies"), F.count_if(same).alias("same_team"), F.count_if(~same & unknown).alias("unknown_team"),
    )


def _named(rows: DataFrame, count: str) -> DataFrame:
    """How many rows name each team of a league, on either side."""
    teams = F.array_distinct(F.array("home_team", "away_team"))
    return rows.select("league", F.explode(teams).alias("name")).where("name is not null").groupBy("league", "name").agg(F.count("*").alias(count))


def suggest_team_aliases(matches: DataFrame, requests: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names that differ from a team with more matches only in case or outer spaces, unless already listed as aliases."""
    names = _named(matches, "matches").join(_named(requests.dropDuplicates(["request_id"]), "requests"), ["league", "name"], "full").fillna(0, ["matches", "requests"])
    keyed = names.withColumn("key", F.lower(F.trim("name")))
    played = keyed.where("matches > 0").groupBy("league", "key").agg(F.min(F.struct((-F.col("matches")).alias("n"), F.col("name").alias("team")))["team"].alias("team"))
    listed = aliases.select("league", F.col("alias").alias("name")).distinct()
    return keyed.join(played, ["league", "key"]).where("name != team").join(listed, ["league", "name"], "left_anti").select(
        "league", F.col("name").alias("alias"), "team", "matches", "requests"
    )


def requested_team_history(requests: DataFrame, timeline: DataFrame, either_venue: bool = False) -> DataFrame:
    """Matches of each requested team at the venue it is requested for, or at both."""
    side = lambda venue: F.struct(F.lit(venue).alias("venue"), F.col(f"{venue}_team").alias("team"))
    wanted = requests.where("home_team != away_team").select("league", F.inline(F.array(side("home"), side("away"))))
    on = ["league", "team"] if either_venue else ["league", "team", "venue"]
    return timeline.join(wanted.select(*on).distinct(), on, "left_semi").select(
        "league", "team", "venue", *MATCH_LINE, "season", "match_date", "opponent", "goals_for", "goals_against", "outcome"
    )


def team_selection(teams: DataFrame, strengths: DataFrame) -> DataFrame:
    """Teams and badges offered per league: those that played, or all with a strength where none has."""
    badges = strengths.groupBy("league", "team").agg(F.max("badge_url").alias("badge_url"))
    played = teams.select("league", "team").join(badges, ["league", "team"], "left").withColumn("source", F.lit("history"))
    default = badges.join(teams.select("league").distinct(), "league", "left_anti").withColumn("source", F.lit("default"))
    by_name = Window.partitionBy("league").orderBy(F.col("team").cast("binary"))
    return played.unionByName(default).select(
        "league", "team", F.row_number().over(by_name).alias("position"), F.coalesce("badge_url", F.lit(PLACEHOLDER_BADGE)).alias("badge"), "source"
    )


def project_final_table(matches: DataFrame, strengths: DataFrame, season: str, day: str) -> DataFrame:
    """Points won before ``day`` and those to expect from the season's other matches, by the strengths of both teams.

    Of a match still to play, undated ones included, only its league and teams are used.
    """
    rows = matches.where(F.col("season") == season).withColumn("done", F.coalesce(F.col("match_date") < F.lit(day).cast("date"), F.lit(False)))
    rated = team_attributes(rows, strengths)
    home, draw, away = strength_probabilities(F.col("home_strength"), F.col("away_strength"))

    def side(venue: str, won: str, chance) -> Column:
        points = F.when(F.col("result") == won, 3).when(F.col("result") == "D", 1).otherwise(0)
        return F.struct(F.col(f"{venue}_team").alias("team"), F.when(F.col("done"), points).alias("points"), F.when(~F.col("done"), 3 * chance + draw).alias("expected"))

    teams = rated.select("league", "season", F.inline(F.array(side("home", "H", home), side("away", "A", away)))).where("team is not null")
    return teams.groupBy("league", "season", "team").agg(
        F.count("points").alias("played"), F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"), F.count("expected").alias("remaining"),
        (F.coalesce(F.sum("points"), F.lit(0)) + F.coalesce(F.sum("expected"), F.lit(0.0))).alias("projected_points"),
    )


def contradictory_results(matches: DataFrame, half_times: DataFrame) -> DataFrame:
    """Played matches that contradict themselves or another match, one row per reason.

    ``score``: the result is not the one the goals give.  ``half_time``: a side
    had more goals at half-time than at the end.  ``same_team``: a team meets
    itself.  ``same_day``: a team plays another match that day.
    """
    home, away = F.col("home_goals"), F.col("away_goals")
    implied = F.when(home > away, "H").when(home < away, "A").otherwise("D")
    goals = lambda text: F.when(F.col(text).rlike("^[0-9]+$"), F.expr(f"try_cast({text} as decimal(38, 0))"))
    early = half_times.select(*MATCH_LINE, goals("HTHG").alias("_home"), goals("HTAG").alias("_away"))
    teams = F.array_distinct(F.array("home_team", "away_team"))
    days = matches.where("match_date is not null").select(*MATCH_LINE, "league", "match_date", F.explode(teams).alias("team")).where("team is not null")
    busy = days.groupBy("league", "match_date", "team").agg(F.count("*").alias("n")).where("n > 1")
    twice = days.join(busy, ["league", "match_date", "team"]).select(*MATCH_LINE, F.lit(True).alias("_twice")).distinct()
    reasons = {
        "score": F.col("result") != implied,
        "half_time": F.coalesce(F.col("_home") > home, F.lit(False)) | F.coalesce(F.col("_away") > away, F.lit(False)),
        "same_team": F.col("home_team") == F.col("away_team"),
        "same_day": F.col("_twice"),
    }
    found = F.array_compact(F.array(*(F.when(holds, reason) for reason, holds in reasons.items())))
    return matches.join(early, MATCH_LINE, "left").join(twice, MATCH_LINE, "left").select(
        *MATCH_LINE, F.explode(found).alias("reason"), "league", "match_date", "home_team", "away_team", "home_goals", "away_goals", "result"
    )


def refresh_team_strengths(matches: DataFrame, ratings: DataFrame, strengths: DataFrame) -> DataFrame:
    """Strengths from 1 to 100 by the latest ratings of the teams of each league's latest season; others keep theirs."""
    latest = matches.groupBy("league").agg(F.max("season").alias("season"))
    recent = matches.join(latest, ["league", "season"]).select("league", F.explode(F.array("home_team", "away_team")).alias("team")).where("team is not null").distinct()
    rated = ratings.join(recent, ["league", "team"], "left_semi")
    new = rated.select("league", "team", F.least(F.lit(100), F.greatest(F.lit(1), F.floor((F.col("rating") - 1400) / 2 + 0.5))).cast("int").alias("new"))
    stored = strengths.select("league", "team", F.col("strength").alias("previous"), "badge_url").distinct()
    return stored.join(new, ["league", "team"], "full").select(
        "league", "team", F.coalesce("new", "previous").alias("strength"), "previous", "badge_url", F.col("new").isNotNull().alias("rated")
    )

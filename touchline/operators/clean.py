"""From landed season-file lines to the clean match table.

A line (source_file, line_no) may arrive many times: identical copies of a
delivery, re-deliveries and corrections.  Its latest version (by loaded_at)
is the one that counts.  The latest version is chosen with an aggregate
(``max`` of a struct led by loaded_at) so copies are combined map-side
before any shuffle, however many copies a single line has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import date_format_of, parse_match_date
from touchline.functions.results import layout_of, standard_goal_columns
from touchline.functions.seasons import league_of, season_code_of, season_label
from touchline.schema import MATCH_COLUMNS
from touchline.sources.tables import distinct_aliases

GOAL_TEXT = ["FTHG", "FTAG", "FTR", "HG", "AG", "Res"]
CLEAN_INPUT = ["Date", "HomeTeam", "AwayTeam"] + GOAL_TEXT


def latest_versions(rows: DataFrame, columns: list[str] = CLEAN_INPUT) -> DataFrame:
    """One row per (source_file, line_no): the columns of its latest version."""
    latest = F.max(F.struct("loaded_at", *columns)).alias("v")
    return (
        rows.select("source_file", "line_no", "loaded_at", *columns)
        .groupBy("source_file", "line_no")
        .agg(latest)
        .select("source_file", "line_no", "v.*")
    )


def standardize_result_columns(latest: DataFrame) -> DataFrame:
    """Typed goals and result from either layout, with the layout and completeness flag."""
    return (
        latest.withColumns(standard_goal_columns())
        .withColumn("layout", layout_of())
        .withColumn(
            "complete",
            F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull() & F.col("result").isNotNull(),
        )
        .select("source_file", "line_no", "home_goals", "away_goals", "result", "layout", "complete")
    )


def parse_match_dates(latest: DataFrame) -> DataFrame:
    """Each line's date text, its parsed date and the layout it matched (null if unreadable)."""
    parsed = parse_match_date(F.col("Date"))
    return latest.select(
        "source_file",
        "line_no",
        F.col("Date").alias("raw"),
        parsed.alias("match_date"),
        F.when(parsed.isNotNull(), date_format_of(F.col("Date"))).alias("format"),
    )


def alias_dimension(aliases: DataFrame) -> DataFrame:
    """The alias table once per (league, alias), marked for broadcast if its size allows."""
    return distinct_aliases(aliases)


def canonical_teams(df: DataFrame, aliases: DataFrame, columns=("home_team", "away_team"), prepared: bool = False) -> DataFrame:
    """Replace each name once by its canonical name where (league, alias) matches exactly.

    ``prepared`` means ``aliases`` already is an :func:`alias_dimension`.
    """
    dim = aliases if prepared else alias_dimension(aliases)
    out = df
    for col in columns:
        a = dim.select(
            F.col("league").alias("_al_league"), F.col("alias").alias("_al_alias"), F.col("team").alias("_al_team")
        )
        out = (
            out.join(a, (out["league"] == a["_al_league"]) & (out[col] == a["_al_alias"]), "left")
            .withColumn(col, F.coalesce(F.col("_al_team"), F.col(col)))
            .drop("_al_league", "_al_alias", "_al_team")
        )
    return out


def line_id(source_file, line_no):
    """A stable 60-bit id of a file line: the first 15 hex digits of md5("file:line")."""
    digest = F.md5(F.concat_ws(":", source_file, line_no.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def typed_lines(rows: DataFrame) -> DataFrame:
    """Latest version of every line with typed goals, result, date, league and season."""
    latest = latest_versions(rows)
    return latest.withColumns(standard_goal_columns()).withColumns(
        {
            "league": league_of(F.col("source_file")),
            "season": season_label(season_code_of(F.col("source_file"))),
            "match_date": parse_match_date(F.col("Date")),
        }
    )


def clean_matches(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """The clean match table: one typed row per complete line, latest version.

    Lines whose latest version lacks a goal count or a valid result are left
    out (see :func:`incomplete_lines`).  ``match_id`` is a stable 60-bit hash
    of the line's identity (:func:`line_id`).
    """
    typed = typed_lines(rows).filter(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull() & F.col("result").isNotNull()
    )
    named = typed.select(
        "source_file",
        "line_no",
        line_id(F.col("source_file"), F.col("line_no")).alias("match_id"),
        "loaded_at",
        "league",
        "season",
        "match_date",
        F.col("HomeTeam").alias("home_team"),
        F.col("AwayTeam").alias("away_team"),
        "home_goals",
        "away_goals",
        "result",
    )
    return canonical_teams(named, aliases).select(*MATCH_COLUMNS)


def incomplete_lines(rows: DataFrame) -> DataFrame:
    """Quarantine: lines whose latest version cannot count as a played match, with the reason."""
    typed = typed_lines(rows)
    goals_missing = F.col("home_goals").isNull() | F.col("away_goals").isNull()
    return typed.filter(goals_missing | F.col("result").isNull()).select(
        "source_file",
        "line_no",
        "loaded_at",
        F.when(goals_missing, F.lit("goals")).otherwise(F.lit("result")).alias("reason"),
        F.col("HomeTeam").alias("raw"),
    )


def undated_counts(matches: DataFrame) -> DataFrame:
    """Per file, how many kept lines have no readable match day."""
    return matches.groupBy("source_file").agg(F.count_if(F.col("match_date").isNull()).alias("undated_lines"))


def canonical_team_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw team name of every league's files, all versions, with its canonical name."""
    names = (
        rows.select(
            league_of(F.col("source_file")).alias("league"),
            F.explode(F.array("HomeTeam", "AwayTeam")).alias("raw_name"),
        )
        .filter(F.col("raw_name").isNotNull())
        .distinct()
    )
    dim = distinct_aliases(aliases).select(
        "league", F.col("alias").alias("raw_name"), F.col("team").alias("canonical_alias")
    )
    return names.join(dim, ["league", "raw_name"], "left").select(
        "league",
        "raw_name",
        F.coalesce("canonical_alias", "raw_name").alias("canonical"),
        F.col("canonical_alias").isNotNull().alias("aliased"),
    )


def season_labels(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Season code, readable label and label-to-code round trip of every landed file."""
    from touchline.functions.seasons import season_code_back

    paths = rows.select("source_file").union(files.select("source_file")).distinct()
    code = season_code_of(F.col("source_file"))
    return paths.select(
        "source_file",
        code.alias("season_code"),
        season_label(code).alias("season"),
    ).withColumn("code_back", season_code_back(F.col("season")))


def results_quality_report(rows: DataFrame, matches: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per landed file: rows, lines, repeated rows, changed lines, incomplete and undated lines."""
    # Copies of a row are told by its digest, so that whole rows are never shuffled.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*rows.columns)), 256))
    goals = F.struct(*GOAL_TEXT)
    per_line = rows.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.size(F.collect_set(digest)).alias("_distinct"), F.size(F.collect_set(goals)).alias("_versions")
    )
    per_file = per_line.groupBy("source_file").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
        F.count_if(F.col("_versions") >= 2).alias("changed_lines"),
    )
    incomplete = quarantine.groupBy("source_file").agg(F.count(F.lit(1)).alias("incomplete_lines"))
    undated = undated_counts(matches)
    out = (
        per_file.join(incomplete, "source_file", "left")
        .join(undated, "source_file", "left")
    )
    return out.select(
        "source_file",
        "rows",
        "lines",
        "repeated_rows",
        "changed_lines",
        F.coalesce("incomplete_lines", F.lit(0)).cast("bigint").alias("incomplete_lines"),
        F.coalesce("undated_lines", F.lit(0)).cast("bigint").alias("undated_lines"),
    )


def validate_season_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Layout and missing required columns of every delivered file, from its latest header."""
    latest = files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by(F.struct("league", "season_code", "header"), "delivered_at").alias("v"),
    )
    names = F.transform(F.split(F.col("header"), ","), lambda x: F.trim(x))

    def has(name: str):
        return F.array_contains(F.col("_names"), name)

    required = [("HomeTeam", None), ("AwayTeam", None), ("FTHG", "HG"), ("FTAG", "AG"), ("FTR", "Res")]
    missing = F.filter(
        F.array(*[F.when(~has(main) & (F.lit(True) if alt is None else ~has(alt)), F.lit(main)) for main, alt in required]),
        lambda x: x.isNotNull(),
    )
    seen = rows.select("source_file").distinct().withColumn("has_lines", F.lit(True))
    return (
        latest.select("source_file", "deliveries", "v.*")
        .withColumn("_names", names)
        .select(
            "source_file",
            "league",
            "season_code",
            season_label(season_code_of(F.col("source_file"))).alias("season"),
            "deliveries",
            "header",
            F.when(has("FTHG"), F.lit("main")).when(has("HG"), F.lit("other")).alias("layout"),
            F.array_sort(missing).alias("missing"),
        )
        .join(seen, "source_file", "left")
        .withColumn("has_lines", F.coalesce("has_lines", F.lit(False)))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the cleaning queries return, used by the
# tests to check the Spark plans.  Tables are views named as the landed tables.

LATEST_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) AS rn
  FROM result_rows
) WHERE rn = 1
"""

SEASON_LABEL_SQL = """
CASE WHEN regexp_full_match({code}, '[0-9]{{4}}') THEN
  (CASE WHEN CAST(substr({code}, 1, 2) AS INT) >= 50 THEN '19' ELSE '20' END) || substr({code}, 1, 2) || '-' ||
  (CASE WHEN CAST(substr({code}, 3, 2) AS INT) >= 50 THEN '19' ELSE '20' END) || substr({code}, 3, 2)
ELSE {code} END
"""

MATCH_DATE_SQL = """
CASE
  WHEN regexp_full_match({raw}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_CAST(
    split_part({raw}, '/', 3) || '-' || lpad(split_part({raw}, '/', 2), 2, '0') || '-' || lpad(split_part({raw}, '/', 1), 2, '0') AS DATE)
  WHEN regexp_full_match({raw}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN TRY_CAST(
    (CASE WHEN CAST(split_part({raw}, '/', 3) AS INT) >= 50 THEN '19' ELSE '20' END) || split_part({raw}, '/', 3)
    || '-' || lpad(split_part({raw}, '/', 2), 2, '0') || '-' || lpad(split_part({raw}, '/', 1), 2, '0') AS DATE)
  WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({raw} AS DATE)
END
"""

TYPED_LINES_SQL = f"""
SELECT source_file, line_no, loaded_at, HomeTeam, AwayTeam, "Date",
  regexp_extract(source_file, 'landing/([^/]*)/([^/]*)/', 2) AS league,
  {SEASON_LABEL_SQL.format(code="regexp_extract(source_file, 'landing/([^/]*)/([^/]*)/', 1)")} AS season,
  {MATCH_DATE_SQL.format(raw='"Date"')} AS match_date,
  CASE WHEN regexp_full_match(coalesce(FTHG, HG), '[0-9]+') THEN TRY_CAST(coalesce(FTHG, HG) AS INTEGER) END AS home_goals,
  CASE WHEN regexp_full_match(coalesce(FTAG, AG), '[0-9]+') THEN TRY_CAST(coalesce(FTAG, AG) AS INTEGER) END AS away_goals,
  CASE WHEN coalesce(FTR, Res) IN ('H', 'D', 'A') THEN coalesce(FTR, Res) END AS result
FROM ({LATEST_LINES_SQL}) l
"""

CLEAN_MATCHES_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
al AS (SELECT DISTINCT league, alias, team FROM team_aliases)
SELECT t.source_file, t.line_no,
  ('0x' || substr(md5(t.source_file || ':' || CAST(t.line_no AS VARCHAR)), 1, 15))::BIGINT AS match_id,
  t.loaded_at, t.league, t.season, t.match_date,
  coalesce(ah.team, t.HomeTeam) AS home_team, coalesce(aa.team, t.AwayTeam) AS away_team,
  t.home_goals, t.away_goals, t.result
FROM t
LEFT JOIN al ah ON ah.league = t.league AND ah.alias = t.HomeTeam
LEFT JOIN al aa ON aa.league = t.league AND aa.alias = t.AwayTeam
WHERE t.home_goals IS NOT NULL AND t.away_goals IS NOT NULL AND t.result IS NOT NULL
"""

INCOMPLETE_LINES_SQL = f"""
SELECT source_file, line_no, loaded_at,
  CASE WHEN home_goals IS NULL OR away_goals IS NULL THEN 'goals' ELSE 'result' END AS reason,
  HomeTeam AS raw
FROM ({TYPED_LINES_SQL}) t
WHERE home_goals IS NULL OR away_goals IS NULL OR result IS NULL
"""

PARSE_MATCH_DATES_SQL = f"""
SELECT source_file, line_no, "Date" AS raw, d AS match_date,
  CASE WHEN d IS NULL THEN NULL
       WHEN regexp_full_match("Date", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'd/m/yyyy'
       WHEN regexp_full_match("Date", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN 'd/m/yy'
       ELSE 'yyyy-mm-dd' END AS format
FROM (SELECT *, {MATCH_DATE_SQL.format(raw='"Date"')} AS d FROM ({LATEST_LINES_SQL}) l)
"""

STANDARDIZE_RESULT_COLUMNS_SQL = f"""
SELECT source_file, line_no, home_goals, away_goals, result, layout,
  home_goals IS NOT NULL AND away_goals IS NOT NULL AND result IS NOT NULL AS complete
FROM (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(coalesce(FTHG, HG), '[0-9]+') THEN TRY_CAST(coalesce(FTHG, HG) AS INTEGER) END AS home_goals,
    CASE WHEN regexp_full_match(coalesce(FTAG, AG), '[0-9]+') THEN TRY_CAST(coalesce(FTAG, AG) AS INTEGER) END AS away_goals,
    CASE WHEN coalesce(FTR, Res) IN ('H', 'D', 'A') THEN coalesce(FTR, Res) END AS result,
    CASE WHEN FTHG IS NOT NULL OR FTAG IS NOT NULL OR FTR IS NOT NULL THEN 'main'
         WHEN HG IS NOT NULL OR AG IS NOT NULL OR Res IS NOT NULL THEN 'other' END AS layout
  FROM ({LATEST_LINES_SQL}) l
)
"""

SEASON_LABELS_SQL = f"""
SELECT source_file, season_code, season,
  CASE WHEN strpos(season, '-') > 0
       THEN right(split_part(season, '-', 1), 2) || right(split_part(season, '-', 2), 2)
       ELSE season END AS code_back
FROM (
  SELECT source_file, season_code, {SEASON_LABEL_SQL.format(code="season_code")} AS season
  FROM (
    SELECT source_file, regexp_extract(source_file, 'landing/([^/]*)/', 1) AS season_code
    FROM (SELECT source_file FROM result_rows UNION SELECT source_file FROM result_files)
  )
)
"""

CANONICAL_TEAM_NAMES_SQL = """
WITH names AS (
  SELECT DISTINCT regexp_extract(source_file, 'landing/([^/]*)/([^/]*)/', 2) AS league, raw_name
  FROM (SELECT source_file, HomeTeam AS raw_name FROM result_rows UNION ALL SELECT source_file, AwayTeam FROM result_rows)
  WHERE raw_name IS NOT NULL
), al AS (SELECT DISTINCT league, alias, team FROM team_aliases)
SELECT n.league, n.raw_name, coalesce(al.team, n.raw_name) AS canonical, al.team IS NOT NULL AS aliased
FROM names n LEFT JOIN al ON al.league = n.league AND al.alias = n.raw_name
"""

VALIDATE_SEASON_FILES_SQL = f"""
WITH f AS (
  SELECT source_file, count(*) AS deliveries, arg_max(header, delivered_at) AS header,
         arg_max(league, delivered_at) AS league, arg_max(season_code, delivered_at) AS season_code
  FROM result_files GROUP BY source_file
), n AS (SELECT *, list_transform(string_split(header, ','), lambda x: trim(x)) AS names FROM f)
SELECT source_file, league, season_code,
  {SEASON_LABEL_SQL.format(code="regexp_extract(source_file, 'landing/([^/]*)/', 1)")} AS season,
  deliveries, header,
  CASE WHEN list_contains(names, 'FTHG') THEN 'main' WHEN list_contains(names, 'HG') THEN 'other' END AS layout,
  list_sort(list_filter([
    CASE WHEN NOT list_contains(names, 'HomeTeam') THEN 'HomeTeam' END,
    CASE WHEN NOT list_contains(names, 'AwayTeam') THEN 'AwayTeam' END,
    CASE WHEN NOT list_contains(names, 'FTHG') AND NOT list_contains(names, 'HG') THEN 'FTHG' END,
    CASE WHEN NOT list_contains(names, 'FTAG') AND NOT list_contains(names, 'AG') THEN 'FTAG' END,
    CASE WHEN NOT list_contains(names, 'FTR') AND NOT list_contains(names, 'Res') THEN 'FTR' END
  ], lambda x: x IS NOT NULL)) AS missing,
  source_file IN (SELECT source_file FROM result_rows) AS has_lines
FROM n
"""

RESULTS_QUALITY_REPORT_SQL = f"""
WITH per AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS lines FROM result_rows GROUP BY 1
), d AS (
  SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM result_rows) GROUP BY 1
), ch AS (
  SELECT source_file, count(*) AS changed_lines FROM (
    SELECT source_file, line_no, count(*) AS n FROM (
      SELECT DISTINCT source_file, line_no, FTHG, FTAG, FTR, HG, AG, Res FROM result_rows) GROUP BY 1, 2
  ) WHERE n >= 2 GROUP BY 1
), inc AS (
  SELECT source_file, count(*) AS incomplete_lines FROM ({INCOMPLETE_LINES_SQL}) GROUP BY 1
), und AS (
  SELECT source_file, count(*) FILTER (WHERE match_date IS NULL) AS undated_lines FROM ({CLEAN_MATCHES_SQL}) GROUP BY 1
)
SELECT per.source_file, per.rows, per.lines, per.rows - d.distinct_rows AS repeated_rows,
  coalesce(ch.changed_lines, 0) AS changed_lines, coalesce(inc.incomplete_lines, 0) AS incomplete_lines,
  coalesce(und.undated_lines, 0) AS undated_lines
FROM per JOIN d USING (source_file) LEFT JOIN ch USING (source_file)
LEFT JOIN inc USING (source_file) LEFT JOIN und USING (source_file)
"""

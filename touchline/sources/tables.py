"""Read the landed input tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schema import REQUIRED_COLUMNS, TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when no input file carries a required column."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema.

    Columns the files lack come back as nulls; timestamps are read in UTC.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def present_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Column names the stored files of a table actually carry (footers only, of all files)."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(data_dir, name)).columns


def check_required_columns(columns: list[str]) -> None:
    """Fail, naming each required column that none of the inputs provide."""
    have = set(columns)
    missing = [main for main, alt in REQUIRED_COLUMNS if main not in have and (alt is None or alt not in have)]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))


def read_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed season-file lines, with the required-column check applied first."""
    check_required_columns(present_columns(spark, data_dir, "result_rows"))
    return read_table(spark, data_dir, "result_rows")


def distinct_aliases(aliases: DataFrame) -> DataFrame:
    """Alias rows once per (league, alias); repeated rows are copies."""
    return aliases.select("league", "alias", "team").dropDuplicates(["league", "alias"])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; a retried request repeats the whole row."""
    return requests.dropDuplicates(["request_id"])


def playable_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests whose two team names differ (exact comparison)."""
    return distinct_requests(requests).filter(F.col("home_team") != F.col("away_team"))

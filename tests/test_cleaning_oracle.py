"""Cleaning queries against their reference SQL in DuckDB, on sf0.01 and on the odd-rows copy."""

import os

import pytest

import oracle
from touchline.operators import clean
from touchline.plans import jobs

CASES = [
    ("ingest_results", jobs.ingest_results, clean.CLEAN_MATCHES_SQL, ["source_file", "line_no"]),
    ("incomplete_results", jobs.incomplete_results, clean.INCOMPLETE_LINES_SQL, ["source_file", "line_no"]),
    ("parse_match_dates", jobs.parse_match_dates, clean.PARSE_MATCH_DATES_SQL, ["source_file", "line_no"]),
    ("standardize_result_columns", jobs.standardize_result_columns, clean.STANDARDIZE_RESULT_COLUMNS_SQL, ["source_file", "line_no"]),
    ("season_labels", jobs.season_labels, clean.SEASON_LABELS_SQL, ["source_file"]),
    ("canonical_team_names", jobs.canonical_team_names, clean.CANONICAL_TEAM_NAMES_SQL, ["league", "raw_name"]),
    ("validate_season_files", jobs.validate_season_files, clean.VALIDATE_SEASON_FILES_SQL, ["source_file"]),
    ("results_quality_report", jobs.results_quality_report, clean.RESULTS_QUALITY_REPORT_SQL, ["source_file"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, fn, sql, key):
    data_dir = os.path.join(data_root, folder)
    con = oracle.duck(data_dir)
    assert oracle.compare(fn(spark, data_dir), con, sql, key) == []


def test_match_ids_unique(spark, sf001):
    m = jobs.ingest_results(spark, sf001)
    assert m.select("match_id").distinct().count() == m.count()


def test_missing_required_column_is_named(spark, tmp_path):
    from touchline.sources.tables import MissingColumnsError, check_required_columns

    with pytest.raises(MissingColumnsError, match="FTAG"):
        check_required_columns(["HomeTeam", "AwayTeam", "FTHG", "HG", "FTR"])
    check_required_columns(["HomeTeam", "AwayTeam", "HG", "AG", "Res"])

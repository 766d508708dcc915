"""The report on landed files tells copies of a row without moving whole rows."""

import datetime

from touchline.operators import clean
from touchline.schema import RESULT_ROWS_SCHEMA


def test_quality_report_shuffles_no_whole_rows(spark):
    # Made-up lines: one twice, then with another score.
    line = {"source_file": "landing/2223/L1/L1.csv", "line_no": 1, "loaded_at": datetime.datetime(2025, 7, 1), "FTHG": "1", "FTAG": "0", "FTR": "H", "Referee": None}
    rows = spark.createDataFrame([tuple(r.get(f.name) for f in RESULT_ROWS_SCHEMA) for r in (line, line, line | {"FTHG": "2"}, line | {"line_no": 2})], RESULT_ROWS_SCHEMA)
    none = spark.createDataFrame([], "source_file string, match_date date")
    report = clean.results_quality_report(rows, none, none)
    assert not any("Referee" in line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line)
    assert [tuple(r)[1:] for r in report.collect()] == [(4, 2, 1, 1, 0, 0)]

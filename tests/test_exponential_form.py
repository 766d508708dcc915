"""Exponentially weighted form: values over a long history, and no history gathered for each row."""

import datetime

import pytest

import league
from touchline.operators import timeline as TL


def test_exponential_form_gathers_no_history(spark):
    found = TL.with_rolling_stats(TL.match_sequence(TL.team_matches(league.matches(spark))))
    assert "collect_list" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_exponential_form_over_many_matches(spark):
    rows = [("L", "Ash", datetime.date(2000, 1, 1) + datetime.timedelta(days=n), "s", "f", n, n + 1, (0, 1, 3)[n * n % 7 % 3]) for n in range(300)]
    seq = spark.createDataFrame(rows, "league string, team string, match_date date, season string, source_file string, line_no int, match_no int, points int")
    found = TL.with_ewm_points(seq, {"a": 0.8, "b": 0.3}).orderBy("line_no").collect()
    for name, alpha in (("a", 0.8), ("b", 0.3)):
        num = den = 0.0
        for row in found:
            num, den = num * (1 - alpha) + row["points"], den * (1 - alpha) + 1
            assert row[name] == pytest.approx(num / den, abs=1e-12)


def test_points_long_ago_do_not_count(spark):
    rows = [("L", "Ash", datetime.date(2000, 1, 1) + datetime.timedelta(days=n), "s", "f", n, n + 1, 3 if n == 0 else 0) for n in range(30)]
    seq = spark.createDataFrame(rows, "league string, team string, match_date date, season string, source_file string, line_no int, match_no int, points int")
    found = [r["a"] for r in TL.with_ewm_points(seq, {"a": 0.8}).orderBy("line_no").collect()]
    depth = TL.ewm_depth(0.8)
    assert found[depth - 1] == pytest.approx(3 * 0.2 ** (depth - 1) * 0.8, rel=1e-9) and found[depth] == 0

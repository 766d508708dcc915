"""Feature selection, splits, standardisation, metrics and the choice of a model, with hand-worked values."""

import datetime
import math
import random

import pytest

from touchline.operators import  splits


def _feature_rows(draws_last):
    """Made-up match keys of 60 rows, some without a date; the draws are the latest or the earliest matches."""
    rng = random.Random(3)
    rows = []
    for i in range(60):
        day = None if i >= 57 else datetime.date(2022, 8, 1) + datetime.timedelta(days=i // 4)
        draw = i >= 45 if draws_last else i < 15
        rows.append((f"landing/2223/L{i % 3}/L{i % 3}.csv", i, f"L{i % 3}", "2022-2023", day, "D" if draw else "HA"[i % 2]))
    rng.shuffle(rows)
    return rows


SPLIT_SCHEMA = "source_file string, line_no int, league string, season string, match_date date, result string"


def test_chronological_split_takes_the_earliest_rows(spark):
    rows = _feature_rows(draws_last=True)
    ordered = sorted(rows, key=lambda r: (r[4] is None, r[4] or datetime.date.min, r[2], r[3], r[0], r[1]))
    found = splits.chronological_split(spark.createDataFrame(rows, SPLIT_SCHEMA).repartition(4)).collect()
    assert {(r["source_file"], r["line_no"]) for r in found if r["split"] == "train"} == {r[:2] for r in ordered[:48]}
    assert len(found) == 60 and all(r["eligible"] for r in found)
    none = splits.chronological_split(spark.createDataFrame(_feature_rows(draws_last=False), SPLIT_SCHEMA)).collect()
    assert len(none) == 60 and not any(r["eligible"] for r in none)


def test_stratified_split_is_exact_and_repeatable(spark):
    f = spark.createDataFrame(_feature_rows(draws_last=True), SPLIT_SCHEMA)
    first = splits.stratified_split(f).collect()
    tested = {c: sum(r["split"] == "test" and r["result"] == c for r in first) for c in "HDA"}
    assert tested == {c: math.floor(0.2 * sum(r["result"] == c for r in first) + 0.5) for c in "HDA"}
    assert sorted(first) == sorted(splits.stratified_split(f.repartition(7)).collect())


def test_splits_read_the_rows_where_they_lie(spark, tmp_path):
    spark.createDataFrame(_feature_rows(draws_last=True), SPLIT_SCHEMA).write.parquet(f"{tmp_path}/f")
    f = spark.read.parquet(f"{tmp_path}/f")
    for split in (splits.chronological_split(f), splits.stratified_split(f), splits.choose_split(f)[1]):
        assert sorted(split.inputFiles()) == sorted(f.inputFiles())
        assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("draws_last,chosen", [(True, "chronological"), (False, "stratified")])
def test_split_with_more_draws_to_test_is_chosen(spark, draws_last, chosen):
    table, split = splits.choose_split(spark.createDataFrame(_feature_rows(draws_last), SPLIT_SCHEMA))
    found = {r["candidate"]: r for r in table.collect()}
    assert [k for k, r in found.items() if r["chosen"]] == [chosen]
    test = [r for r in split.collect() if r["split"] == "test"]
    assert found[chosen]["test_rows"] == len(test)
    assert found[chosen]["test_draw_share"] == pytest.approx(sum(r["result"] == "D" for r in test) / len(test))


def test_without_an_eligible_split_rows_are_drawn_at_random(spark):
    f = spark.createDataFrame([(*r[:5], "H") for r in _feature_rows(True)], SPLIT_SCHEMA)
    table, split = splits.choose_split(f)
    assert [(r["candidate"], r["eligible"]) for r in table.collect() if r["chosen"]] == [("random", False)]
    assert 0 < split.where("split = 'test'").count() < 30


METRICS = "model string, accuracy double, draw_recall double"

"""Shuffles of match timelines are dealt into more parts where more lines have landed."""

import pytest

import league
from touchline import session
from touchline.operators import features, ratings


@pytest.mark.parametrize("job", [ratings.elo_ratings, features.build_match_features])
def test_parts_grow_with_the_landed_data(spark, job):
    m = league.matches(spark)
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(setting, None)
    session.fit_shuffles(spark, 300 * session.BYTES_PER_PART)
    try:
        plan = job(m)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
    assert ", 300), REPARTITION_BY_COL" in plan and "REPARTITION_BY_NUM" not in plan

"""Training, evaluation and the saved bundle, with small forests and few boosting rounds."""

import pytest
from pyspark.sql import functions as F

from touchline.plans import modeling
from touchline.plans.workspace import workspace
from touchline.session import run_dir

SMALL = dict(forest={"trees": 10, "depth": 6}, boosting={"rounds": 3}, subsampled={"rounds": 3})


@pytest.fixture(scope="module")
def run(spark, sf001):
    return modeling.train_and_select(workspace(spark, sf001).features(), run_dir(spark, "test-train"), **SMALL)


def test_one_model_selected(run):
    rows = run.metrics.collect()
    assert sorted(r["model"] for r in rows) == ["ensemble", "gradient_boosting", "random_forest", "xgboost"]
    assert sum(r["selected"] for r in rows) == 1


def test_probabilities_are_distributions(run):
    p = run.predictions
    total = F.col("p_home") + F.col("p_draw") + F.col("p_away")
    assert p.filter((F.abs(total - 1) > 1e-9) | (F.col("p_home") < 0) | (F.col("p_away") > 1)).count() == 0


def test_boosting_beats_majority_class(run):
    pred = run.predictions.filter(F.col("model") == "gradient_boosting")
    majority = pred.groupBy("result").count().agg(F.max("count")).collect()[0][0] / pred.count()
    acc = pred.agg(F.avg((F.col("prediction") == F.col("result")).cast("double"))).collect()[0][0]
    assert acc > majority


def test_empty_input_is_an_error(spark, sf001):
    f = workspace(spark, sf001).features().limit(0)
    with pytest.raises(ValueError):
        modeling.train_and_select(f, run_dir(spark, "test-empty"), **SMALL)


def test_no_stored_run_is_not_an_error(spark, tmp_path):
    (tmp_path / "broken_off" / "complete").mkdir(parents=True)
    for folder in ("absent", "broken_off"):
        assert modeling.load_run(spark, str(tmp_path / folder)) is None

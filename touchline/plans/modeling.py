"""Train, evaluate, combine, select and save the outcome model; score with a bundle.

The pooled feature table (all leagues) is pruned of correlated features
before any split, split by :func:`touchline.operators.splits.choose_split`,
standardised with training statistics, and fed to the three candidates.
The ensemble soft-votes the candidates with rank weights, and the selected
model is saved only when its accuracy reaches 0.45.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import evaluation as EV
from touchline.operators import selection as SEL
from touchline.operators import splits as SP
from touchline.operators import training as TR
from touchline.operators import trees as T
from touchline.schema import BASE_FEATURES, CANDIDATE_MODELS
from touchline.sources.bundle import Bundle, load_bundle, save_bundle

KEY = ["source_file", "line_no"]


@dataclass
class TrainingRun:
    bundle: Bundle
    candidates_table: DataFrame  # choose_split's candidate rows
    pruning: DataFrame
    binary: DataFrame
    scaling: DataFrame
    predictions: DataFrame  # test predictions of every model, written
    metrics: DataFrame  # model, accuracy, draw_recall, n_test, selected
    saved_to: str | None


def score(bundle: Bundle, features: DataFrame, keep: list[str], model: str) -> DataFrame:
    """Probabilities and label of ``model`` (a member or ``ensemble``) for each feature row."""
    assembled = TR.assemble(TR.scaled(features, bundle.params, keep), bundle.features)
    if model != "ensemble":
        return TR.predict(bundle.candidates[model], assembled, keep)
    parts = [
        TR.predict(c, assembled, keep).withColumn("model", F.lit(name)) for name, c in bundle.candidates.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    weights = features.sparkSession.createDataFrame(list(bundle.weights.items()), "model string, weight double")
    return EV.soft_vote(stacked, weights, keep)


class TrainingData(NamedTuple):
    """Scaled train and test rows, with everything that was decided on the way."""

    kept: list[str]
    params: list[dict]
    cuts: list[list[float]]  # values that divide each feature into bins
    train: DataFrame
    test: DataFrame
    candidates_table: DataFrame
    pruning: DataFrame
    binary: DataFrame
    scaling: DataFrame


def prepare(f: DataFrame, test_size: float = 0.2, seed: int = 42) -> TrainingData:
    """Prune, split and scale a written feature table, which is read again for each use of the train and test rows."""
    if f.limit(1).count() == 0:
        raise ValueError("no feature rows to train on")
    cols = list(BASE_FEATURES)
    corr = SEL.feature_correlations(f, cols)
    pruning = SEL.prune_correlated(corr, cols)
    pruned = {r["feature"] for r in pruning.filter("dropped").select("feature").collect()}
    kept = [c for c in cols if c not in pruned]

    candidates_table, rows = SP.choose_split(f, test_size, seed)
    train_raw = rows.filter(F.col("split") == "train")
    test_raw = rows.filter(F.col("split") == "test")
    binary = SEL.binary_features(train_raw, kept)
    scaling = SEL.scale_parameters(train_raw, kept, binary)
    params = [r.asDict() for r in scaling.collect()]
    order = {c: i for i, c in enumerate(kept)}
    params.sort(key=lambda p: order[p["feature"]])

    train = TR.assemble(TR.scaled(train_raw, params, KEY + ["result"]), kept)
    test = TR.assemble(TR.scaled(test_raw, params, KEY + ["result"]), kept)
    return TrainingData(kept, params, T.cuts_of(train, "features", len(kept)), train, test, candidates_table, pruning, binary, scaling)


def train_candidate(f: DataFrame, name: str, seed: int = 42, **settings) -> DataFrame:
    """Fit a single candidate and predict the test rows."""
    data = prepare(f, seed=seed)
    return TR.predict(TR.fit_candidate(name, data.train, data.cuts, KEY, seed, **settings), data.test, KEY + ["result"])


def train_and_select(
    f: DataFrame,
    out_dir: str,
    test_size: float = 0.2,
    seed: int = 42,
    forest: dict | None = None,
    boosting: dict | None = None,
    subsampled: dict | None = None,
) -> TrainingRun:
    """The whole model job over a feature table; writes predictions and (if good enough) the bundle."""
    spark = f.sparkSession
    kept, params, cuts, train, test, candidates_table, pruning, binary, scaling = prepare(f, test_size, seed)
    settings = {"random_forest": forest, "gradient_boosting": boosting, "xgboost": subsampled}
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = {name: pool.submit(TR.fit_candidate, name, train, cuts, KEY, seed, **(own or {})) for name, own in settings.items()}
        fitted = {name: futures[name].result() for name in CANDIDATE_MODELS}

    parts = [TR.predict(fitted[n], test, KEY + ["result"]).withColumn("model", F.lit(n)) for n in CANDIDATE_MODELS]
    members = parts[0].unionByName(parts[1]).unionByName(parts[2])
    members.write.mode("overwrite").parquet(f"{out_dir}/member_predictions")
    members = spark.read.parquet(f"{out_dir}/member_predictions")
    member_metrics = EV.evaluate(members)
    weights_df = EV.rank_models(member_metrics)
    weights = {r["model"]: float(r["weight"]) for r in weights_df.collect()}
    ens = EV.soft_vote(members, weights_df, KEY).join(members.filter(F.col("model") == CANDIDATE_MODELS[0]).select(*KEY, "result"), KEY)
    predictions = members.unionByName(ens.withColumn("model", F.lit("ensemble")))
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    chosen = EV.select_model(EV.evaluate(predictions))
    metrics_rows = chosen.collect()
    selected = next(r["model"] for r in metrics_rows if r["selected"])
    metrics = chosen.select(
        "model", "accuracy", "draw_recall", F.col("rows").alias("n_test"), "selected"
    )
    bundle = Bundle(
        kept,
        params,
        fitted,
        weights,
        [{k: r[k] for k in ("model", "accuracy", "draw_recall", "rows")} for r in metrics_rows],
        selected,
    )
    selected_accuracy = next(r["accuracy"] for r in metrics_rows if r["selected"])
    saved_to = None
    if selected_accuracy >= EV.MIN_SAVE_ACCURACY:
        saved_to = f"{out_dir}/bundle"
        save_bundle(spark, bundle, saved_to)
    run = TrainingRun(bundle, candidates_table, pruning, binary, scaling, predictions, metrics, saved_to)
    _write_run(run, out_dir)
    return run


def _write_run(run: TrainingRun, out_dir: str) -> None:
    """Persist the run's tables and fitted members so later sessions can reuse it."""
    spark = run.predictions.sparkSession
    for name in ("candidates_table", "pruning", "binary", "scaling", "metrics"):
        getattr(run, name).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    save_bundle(spark, run.bundle, f"{out_dir}/artifacts")
    marker = {"saved_to": run.saved_to}
    spark.createDataFrame([(json.dumps(marker),)], "v string").coalesce(1).write.mode("overwrite").text(f"{out_dir}/complete")


def load_run(spark, out_dir: str) -> TrainingRun | None:
    """A completed training run stored under ``out_dir``, or None if there is none."""
    try:
        written = spark.read.text(f"{out_dir}/complete").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if written is None:  # the run broke off while it was marked complete
        return None
    marker = json.loads(written["value"])
    tables = {n: spark.read.parquet(f"{out_dir}/{n}") for n in ("candidates_table", "pruning", "binary", "scaling", "metrics")}
    return TrainingRun(
        load_bundle(spark, f"{out_dir}/artifacts"),
        tables["candidates_table"],
        tables["pruning"],
        tables["binary"],
        tables["scaling"],
        spark.read.parquet(f"{out_dir}/predictions"),
        tables["metrics"],
        marker["saved_to"],
    )


def top_features(run: TrainingRun, k: int = 10) -> DataFrame:
    """The ten most important features of each fitted candidate (ties by feature position)."""
    rows = []
    for name in CANDIDATE_MODELS:
        imp = TR.importances(run.bundle.candidates[name], run.bundle.features)
        ranked = sorted(enumerate(imp), key=lambda t: (-t[1][1], t[0]))[:k]
        rows += [(name, r + 1, feat, value) for r, (_, (feat, value)) in enumerate(ranked)]
    spark = run.predictions.sparkSession
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")

"""How good predictions proved: against played results, against the market, and by stated probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.evaluation import evaluate
from touchline.operators.scoring import argmax_label
from touchline.schema import MATCH_KEY, MATCH_ORDER

_MARKET_ODDS = {"p_home": "AvgH", "p_draw": "AvgD", "p_away": "AvgA"}


def grade_predictions(answers: DataFrame, matches: DataFrame) -> DataFrame:
    """Each answer with the first match of its pair at that venue on or after the day it was asked.

    ``answers`` holds request_id, requested_at, league, both teams, the three
    ``*_probability`` columns and prediction.  Undated matches never count, and
    an answer whose match is not played yet has nulls.  Requests for the same
    pair on the same day are matched once, however many there are.
    """
    asked = answers.withColumn("day", F.to_date("requested_at"))
    pair = ["league", "home_team", "away_team"]
    played = matches.where("match_date is not null").select(*pair, *MATCH_ORDER, "result")
    first = (
        asked.select(*pair, "day").distinct().join(played, pair).where("match_date >= day")
        .groupBy(*pair, "day").agg(F.min(F.struct(*MATCH_ORDER, "result")).alias("m")).select(*pair, "day", "m.*")
    )
    p_result = (
        F.when(F.col("result") == "H", F.col("home_win_probability"))
        .when(F.col("result") == "D", F.col("draw_probability"))
        .when(F.col("result") == "A", F.col("away_win_probability"))
    )
    return asked.join(first, [*pair, "day"], "left").select(
        "request_id", "league", "prediction", *MATCH_KEY, "match_date", "result", p_result.alias("p_result"), (F.col("prediction") == F.col("result")).alias("correct")
    )


def graded_accuracy(graded: DataFrame) -> DataFrame:
    """Each league's number of answers whose match was played, and the share that was right."""
    return graded.groupBy("league").agg(F.count("correct").alias("played"), F.avg(F.col("correct").cast("double")).alias("accuracy"))


def calibration_report(predictions: DataFrame) -> DataFrame:
    """Per model and outcome, the tenths of predicted probability against how often the outcome occurred."""
    case = lambda outcome, p: F.struct(F.lit(outcome).alias("outcome"), F.col(p).alias("p"))
    cases = predictions.select("model", "result", F.inline(F.array(case("H", "p_home"), case("D", "p_draw"), case("A", "p_away"))))
    # Compared with each bound, as multiplying by ten may round across one.
    bin_ = sum(((F.col("p") >= k / 10).cast("int") for k in range(2, 10)), (F.col("p") >= 0.1).cast("int"))
    return cases.groupBy("model", "outcome", bin_.alias("bin")).agg(
        F.count("*").alias("cases"), F.avg("p").alias("mean_predicted"), F.avg((F.col("outcome") == F.col("result")).cast("double")).alias("observed_share")
    )


def market_predictions(lines: DataFrame) -> DataFrame:
    """Outcome probabilities that the mean market odds imply; lines without three decimal odds above 1 are left out."""
    odds = {p: F.when(F.col(c).rlike(r"^[0-9]+(\.[0-9]+)?$"), F.expr(f"try_cast({c} as double)")) for p, c in _MARKET_ODDS.items()}
    priced = lines.select(*MATCH_KEY, *(o.alias(p) for p, o in odds.items())).where(" and ".join(f"{p} > 1" for p in odds))
    total = sum((1 / F.col(p) for p in list(odds)[1:]), 1 / F.col("p_home"))
    shares = priced.select(*MATCH_KEY, *((1 / F.col(p) / total).alias(p) for p in odds))
    return shares.withColumn("prediction", argmax_label(*(F.col(p) for p in odds)))


def compare_with_market(predictions: DataFrame, lines: DataFrame) -> DataFrame:
    """Accuracy, draw recall and Brier score of every model and of the market, on the rows that have odds."""
    market = market_predictions(lines)
    one = predictions.select("model").agg(F.min("model").alias("model"))
    results = predictions.join(one, "model").select(*MATCH_KEY, "result")
    priced = market.join(results, MATCH_KEY).withColumn("model", F.lit("market"))
    modelled = predictions.join(market.select(*MATCH_KEY), MATCH_KEY, "left_semi")
    columns = ["model", "result", "prediction", "p_home", "p_draw", "p_away"]
    compared = priced.select(columns).unionByName(modelled.select(columns))
    miss = lambda p, outcome: F.pow(F.col(p) - (F.col("result") == outcome).cast("double"), 2)
    brier = compared.groupBy("model").agg(F.avg(miss("p_home", "H") + miss("p_draw", "D") + miss("p_away", "A")).alias("brier"))
    return evaluate(compared).join(brier, "model").select("model", "rows", "accuracy", "draw_recall", "brier")

"""Train/test splits of the pooled feature rows, exact and without sorting or shuffling them.

A split puts the first so many rows of an order on one side.  Only the row at
the cut has to be found: rows are counted by the first column of the order,
then, where the cut falls, by the next one.  Each other row is then told by
comparing it with the cut, so no row is moved and a split costs a few
scans of the key columns.

The chronological split cuts one order of all rows.  The stratified split cuts
each result class in the order of a seeded hash.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["source_file", "line_no"]
ORDER = ["match_date", "league", "season", *KEY]
TEST_SHARE = 0.2
MIN_TEST_DRAW_SHARE = 0.15


def row_at(rows: DataFrame, order: list[str], place: int) -> list | None:
    """The values of ``order`` (nulls last) in the row at the zero-based ``place``; None if there are fewer rows."""
    found = []
    upto = F.sum("count").over(Window.orderBy("at"))
    for c in order:
        # A window over different values, such as match days, never over rows.
        counts = rows.groupBy(F.struct(F.col(c).isNull().alias("absent"), F.col(c).alias("value")).alias("at")).count()
        hit = counts.withColumn("upto", upto).where(F.col("upto") > place).orderBy("upto").first()
        if hit is None:
            return None
        place -= hit["upto"] - hit["count"]
        found.append(hit["at"]["value"])
        rows = rows.where(F.col(c).eqNullSafe(F.lit(found[-1])))
    return found


def before(order: list[str], values: list | None) -> Column:
    """Whether a row comes before ``values`` in ``order`` (nulls last); every row does if there are none."""
    if values is None:
        return F.lit(True)

    def step(later: Column, here: tuple) -> Column:
        c, value = F.col(here[0]), here[1]
        less = c.isNotNull() if value is None else F.coalesce(c < F.lit(value), F.lit(False))
        return less | (c.eqNullSafe(F.lit(value)) & later)

    return reduce(step, reversed([*zip(order, values)]), F.lit(False))


def _with_eligibility(split: DataFrame) -> DataFrame:
    """Add whether both parts have rows and the test part enough draws."""
    stats = split.agg(
        F.count_if(F.col("split") == "train").alias("_train"),
        F.count_if(F.col("split") == "test").alias("_test"),
        F.count_if((F.col("split") == "test") & (F.col("result") == "D")).alias("_test_d"),
    )
    eligible = (F.col("_train") > 0) & (F.col("_test") > 0) & (F.col("_test_d") / F.col("_test") > MIN_TEST_DRAW_SHARE)
    return split.withColumn("eligible", F.lit(stats.select(F.coalesce(eligible, F.lit(False))).head()[0]))


def _sides(f: DataFrame, split: Column) -> DataFrame:
    return _with_eligibility(f.select(*KEY, "result", split.alias("split")))


def chronological_side(f: DataFrame, test_size: float = TEST_SHARE) -> Column:
    """'train' for the earliest floor((1 - test_size) n) rows, else 'test'."""
    cut = row_at(f, ORDER, math.floor(f.count() * (1.0 - test_size)))
    return F.when(before(ORDER, cut), "train").otherwise("test")


def chronological_split(f: DataFrame, test_size: float = TEST_SHARE) -> DataFrame:
    """The earliest floor((1 - test_size) n) rows train, the rest test, with eligibility."""
    return _sides(f, chronological_side(f, test_size))


def seeded_hash(seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("source_file"), F.col("line_no").cast("string")))


def stratified_side(f: DataFrame, test_size: float = TEST_SHARE, seed: int = 42) -> Column:
    """'test' for exactly round(test_size * n_c) rows of each result (halves up), chosen by a seeded hash."""
    # Hashes are counted by their first digits before single ones are.
    order = {"_b": F.substring(seeded_hash(seed), 1, 3), "_h": seeded_hash(seed)}
    hashed = f.select("result", *(c.alias(name) for name, c in order.items()))
    tested = F.lit(False)
    for result, n in f.where("result is not null").groupBy("result").count().collect():
        cut = row_at(hashed.where(F.col("result") == result), list(order), math.floor(n * test_size + 0.5))
        tested = tested | ((F.col("result") == result) & (F.lit(True) if cut is None else order["_h"] < cut[-1]))
    return F.when(tested, "test").when(F.col("result").isNotNull(), "train")


def stratified_split(f: DataFrame, test_size: float = TEST_SHARE, seed: int = 42) -> DataFrame:
    """Per result class, exactly round(test_size * n_c) rows (halves up) go to test, chosen by a seeded hash."""
    f = f.where("result is not null")
    return _sides(f, stratified_side(f, test_size, seed))


def random_side(test_size: float = TEST_SHARE, seed: int = 42) -> Column:
    """'test' for about ``test_size`` of the rows (hash threshold)."""
    frac = F.conv(F.substring(seeded_hash(seed), 1, 8), 16, 10).cast("double") / float(16**8)
    return F.when(frac < test_size, "test").otherwise("train")


def split_summary(split: DataFrame, candidate: str) -> DataFrame:
    return split.agg(
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg(F.when(F.col("split") == "test", F.when(F.col("result") == "D", 1.0).otherwise(0.0))).alias("test_draw_share"),
        F.first("eligible").alias("eligible"),
    ).select(F.lit(candidate).alias("candidate"), "test_rows", "test_draw_share", "eligible")


def choose_split(f: DataFrame, test_size: float = TEST_SHARE, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The candidate table, and the rows with their side of the chosen ``split``.

    The eligible candidate with the higher test draw share wins, chronological
    on a tie; with neither eligible, a seeded random split is chosen.
    """
    chrono, strat = chronological_side(f, test_size), stratified_side(f, test_size, seed)
    splits = {"chronological": _sides(f, chrono), "stratified": _sides(f.where("result is not null"), strat)}
    summary = reduce(DataFrame.unionByName, (split_summary(split, name) for name, split in splits.items())).collect()
    by = {r["candidate"]: r for r in summary}
    c, s = by["chronological"], by["stratified"]
    spark = f.sparkSession
    rows = [
        ("chronological", c["test_rows"], c["test_draw_share"], bool(c["eligible"])),
        ("stratified", s["test_rows"], s["test_draw_share"], bool(s["eligible"])),
    ]
    chosen_name = None
    if c["eligible"] and (not s["eligible"] or c["test_draw_share"] >= s["test_draw_share"]):
        chosen_name, chosen = "chronological", chrono
    elif s["eligible"]:
        chosen_name, chosen = "stratified", strat
    else:
        chosen = random_side(test_size, seed)
        r = split_summary(_sides(f, chosen), "random").collect()[0]
        rows.append(("random", r["test_rows"], r["test_draw_share"], bool(r["eligible"])))
        chosen_name = "random"
    table = spark.createDataFrame(
        [(n, int(t), float(d) if d is not None else None, e, n == chosen_name) for n, t, d, e in rows],
        "candidate string, test_rows bigint, test_draw_share double, eligible boolean, chosen boolean",
    )
    return table, f.withColumn("split", chosen)

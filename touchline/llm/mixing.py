"""Sample documents so that their tokens match target shares of several traits at once."""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.session import shared_dir

TOLERANCE = 1e-4
ROUNDS_PER_WRITE = 3
MAX_ROUNDS = 60
# The part of all tokens to sample.
SAMPLE_RATE = 0.85
LOGGED = 20

_log = logging.getLogger(__name__)

# What a text is about, by the first pattern that it matches.
TOPICS = {
    "legal": r"(?i)licen[cs]ed?\b|copyright|warrant(y|ies)",
    "tables": r"\|[^|\n]*\|[^|\n]*\|",
    "contacts": r"\+\d[\d ()-]{8,}|[\w.]+@[\w.]+",
}
OTHER_TOPIC = "general"


def topic_of(text: Column) -> Column:
    """The topic of a text; null texts have the general one."""
    found = reduce(lambda case, t: case.when(text.rlike(t[1]), t[0]), TOPICS.items(), F)
    return found.otherwise(OTHER_TOPIC)


def tempered_targets(cells: DataFrame, trait: str, exponent: float) -> DataFrame:
    """Target shares (value, share) proportional to a power of each value's tokens: 1 keeps the mix, 0 evens it out."""
    totals = cells.groupBy(F.col(trait).alias("value")).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    return totals.select("value", F.pow("tokens", F.lit(exponent)).alias("share"))


def _fill(cells: DataFrame, trait: str) -> Column:
    """What each value of a trait gets: in proportion to its share, but no more than it has."""
    values = cells.groupBy(trait).agg(F.first(f"_{trait}").alias("s"), F.sum("_cap").alias("cap")).checkpoint()
    level, before = 0.0, None
    while level != before:
        full = F.col("s") * F.lit(level) >= F.col("cap")
        taken, left = values.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("s")))).first()
        # Values that are taken whole leave more to the others, so the level only rises.
        before, level = level, max(level, (1 - taken) / left) if left else math.inf
    return F.least(F.col(f"_{trait}") * F.lit(level), F.sum("_cap").over(Window.partitionBy(trait)))


def _factor(trait: str) -> Column:
    """Scales the cells of each value of a trait towards its target, when none can exceed its cap.

    It never scales too far up, and is exact once the same cells stay at their caps.
    """
    by, weight, cap, target = Window.partitionBy(trait), F.col("weight"), F.col("_cap"), F.col(f"_{trait}")
    full = F.sum(F.when(weight >= cap, cap).otherwise(0.0)).over(by)
    free = F.sum(F.when(weight >= cap, 0.0).otherwise(weight)).over(by)
    rest = F.when(free > 0, (target - full) / F.nullif(free, F.lit(0.0))).when(target >= full * (1 - 1e-12), 1.0)
    return F.greatest(target / F.sum("weight").over(by), rest)


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], rate: float | None = None, tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Fit cell weights to the target shares of every trait by iterative proportional fitting.

    ``cells`` has one row per combination of traits, with its ``tokens``;
    ``targets`` names for each trait a table (value, share), of which only
    values that occur count and which need not sum to 1.  Each round scales the
    weights trait by trait; it ends when every share is within ``tolerance``
    or, for targets that contradict each other, after ``max_rounds``.
    With a ``rate``, the weights divide that part of all tokens and no cell gets
    more than it has: scarce ones are taken whole, and the others make up for them.
    Returns the cells with a positive target, their ``weight`` (sum 1) and the
    ``part`` of their tokens that this takes (0 without a rate).
    """
    shared_dir(cells.sparkSession)
    for trait, target in targets.items():
        target = target.select(F.col("value").alias("_value"), F.col("share").cast("double").alias(f"_{trait}"))
        cells = cells.join(target, F.col(trait).eqNullSafe(F.col("_value"))).drop("_value").where(F.col(f"_{trait}") > 0)
    cells = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    total = cells.agg(F.sum("weight")).first()[0] or 1.0
    cap = F.col("weight") / F.lit(total * rate) if rate else F.lit(math.inf)
    cells = cells.withColumn("_cap", cap).withColumn("weight", F.col("weight") / F.lit(total))
    cells = cells.withColumns({f"_{t}": _fill(cells, t) for t in targets}).checkpoint()
    got = F.least("weight", "_cap")
    off = F.greatest(*(F.abs(F.sum(got).over(Window.partitionBy(t)) / F.col(f"_{t}") - 1) for t in targets), F.lit(0.0))
    for _ in range(0, max_rounds, ROUNDS_PER_WRITE):
        for _ in range(ROUNDS_PER_WRITE):
            for t in targets:
                # Contradicting targets shrink some cells in every round; they stay above zero.
                cells = cells.withColumn("weight", F.greatest(F.col("weight") * _factor(t), F.lit(1e-200)))
        cells = cells.checkpoint()
        worst = cells.select(off.alias("off")).agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    part = F.when(F.col("weight") >= F.col("_cap") * (1 - tolerance), 1.0).otherwise(F.col("weight") / F.col("_cap"))
    return cells.withColumn("part", part).withColumn("weight", got).drop("_cap", *(f"_{t}" for t in targets))


def shortfalls(weighted: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01) -> DataFrame:
    """Targets that the fitted cells do not reach: trait, value, and the shares wanted and reached."""
    out = []
    for trait, target in targets.items():
        reached = weighted.groupBy(F.col(trait).alias("_value")).agg(F.sum("weight").alias("reached"))
        both = target.join(reached, F.col("value").eqNullSafe(F.col("_value")))
        total = both.agg(F.sum("share").alias("total"))
        wanted = both.join(F.broadcast(total)).select(F.lit(trait).alias("trait"), F.col("value").cast("string").alias("value"), (F.col("share") / F.col("total")).alias("wanted"), "reached")  # one row
        out.append(wanted.where(F.col("reached") < F.col("wanted") * (1 - tolerance)))
    return reduce(DataFrame.union, out)


def inclusion_of(described: DataFrame, exponents: dict[str, float], rate: float = SAMPLE_RATE) -> DataFrame:
    """The chance of each combination's documents to be sampled, for tempered targets.

    ``described`` has documents as ``describe`` returns them; ``rate`` is the
    part of their tokens to sample.  Targets out of reach are logged, the
    furthest first.
    """
    cells = described.groupBy(*exponents).agg(F.sum("tokens").alias("tokens")).checkpoint()
    targets = {t: tempered_targets(cells, t, e) for t, e in exponents.items()}
    weighted = rake(cells, targets, rate).checkpoint()
    for r in shortfalls(weighted, targets).orderBy(F.col("reached") - F.col("wanted"), "trait", "value").limit(LOGGED).collect():
        _log.warning("%s %s has too few tokens: %.4f of the sample instead of %.4f", r.trait, r.value, r.reached, r.wanted)
    return weighted.select(*(F.col(t).alias(f"_{t}") for t in exponents), F.col("part").alias("_probability"))


def draw_of(id_: Column, text: Column) -> Column:
    """A fixed random number in [0, 1) for each document."""
    return F.pmod(F.xxhash64(F.lit("mix"), id_, text), F.lit(1 << 52)) / F.lit(float(1 << 52))


def describe(docs: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str) -> DataFrame:
    """Traits, tokens and random number of every document."""
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang"), topic_of(text).alias("topic"),
        F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"), draw_of(F.col(id_col), text).alias("draw"),
    )


def mix_documents(
    docs: DataFrame, exponents: dict[str, float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
    rate: float = SAMPLE_RATE,
) -> DataFrame:
    """Choose documents whose tokens have tempered shares of source, language and topic.

    ``exponents`` gives each trait's power (see ``tempered_targets``), ``rate``
    the part of all tokens to sample; scarce combinations are taken whole.  Returns
    the sampled rows: id, source, lang, topic, tokens and probability.  A null
    source or language is a value of its own; texts without a word have
    nothing to weigh and are left out; repeated rows share one decision.
    """
    shared_dir(docs.sparkSession)
    described = describe(docs, id_col, text_col, source_col, lang_col).checkpoint()
    chance = inclusion_of(described, exponents, rate)
    same = reduce(lambda a, b: a & b, (F.col(t).eqNullSafe(F.col(f"_{t}")) for t in exponents))
    return described.join(chance, same).where("draw < _probability and tokens > 0").select(
        F.col("id").alias(id_col), "source", "lang", "topic", "tokens", F.col("_probability").alias("probability")
    )

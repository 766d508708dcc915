"""Document quality from line labels of a conditional random field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.line_model import fit_line_model, line_share

KEEP_FROM = 0.7


def held_out(id_col: str) -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def quality_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"):
    """Learn from the rows outside the held-out quarter; returns a function from text column to score column.

    The score is the probability that a line is good, averaged over the
    text's lines by length.  Texts that are null or have no word score 0.
    """
    model = fit_line_model(docs, labels.where(~held_out(id_col)), id_col, text_col, label_col)
    return lambda text: line_share(model, text, best_path=False)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every row: id, held_out, score and predicted (1 from ``KEEP_FROM`` on).

    Repeated rows are scored each on their own; a null id is never held out.
    """
    score = quality_scorer(docs, labels, id_col, text_col, label_col)
    return docs.select(
        F.col(id_col), F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"), score(F.col(text_col)).alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))

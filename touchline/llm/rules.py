"""Rule-based filtering of documents: word statistics, then content against boilerplate lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.line_model import _SYMBOL, fit_line_model, line_share
from touchline.llm.texts import SPACE, Texts, count_in, mix, owner, repeated, slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count_text(texts: Texts) -> np.ndarray:
    """The ``COUNTS`` of each text, one column each.

    Words lie between white space; ``word_chars`` counts their code points.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts the words inside any three-word window that the
    text has twice or more.
    """
    data, n = texts.data, len(texts)
    start, end, first = texts.words()
    doc = owner(first)
    h = texts.hashes(start, end)
    inside = np.zeros(len(h), bool)
    if len(h) > 2:
        window = mix(mix(h[:-2] + doc[:-2].astype(np.uint64)) + h[1:-1] * np.uint64(3)) + h[2:] * np.uint64(5)
        whole = np.flatnonzero(doc[:-2] == doc[2:])
        twice = whole[repeated(mix(window[whole]))[0]]
        for k in range(3):
            inside[twice + k] = True
    line, line_end, line_first = texts.lines()
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line)
    copied = repeated(mix(texts.hashes(line, line_end) + owner(line_first).astype(np.uint64)))[1]
    begin, stop = texts.bounds[:-1], texts.bounds[1:]
    points = ~SPACE[data] & ((data & 0xC0) != 0x80)
    return np.stack(
        [
            np.diff(first),
            count_in(points, begin, stop),
            count_in(_SYMBOL[data], begin, stop),
            np.bincount(owner(line_first)[filled & copied], minlength=n),
            np.bincount(doc[inside], minlength=n),
        ],
        axis=1,
    )


def _counts(column: pa.Array) -> pa.Array:
    parts = [count_text(texts) for _, texts in slices(column)]
    table = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
    return pa.StructArray.from_arrays([pa.array(table[:, k].astype(np.int64)) for k in range(len(COUNTS))], COUNTS)


def apply_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Judge every row: id, the counts, base_failed, content_share and kept.

    A text fails the base rules with fewer than ``MIN_WORDS`` words or more
    than half of them in repeated windows.  Of the others, those stay whose
    content lines, by the best labelling of the line model, hold at least
    ``MIN_CONTENT_SHARE`` of the text.  Null texts count as empty.
    """
    model = fit_line_model(docs, labels, id_col, text_col, label_col)
    text = F.col(text_col)
    counts = F.arrow_udf(_counts, f"struct<{', '.join(f'{c}: long' for c in COUNTS)}>")
    found = docs.select(
        F.col(id_col),
        counts(text).alias("_n"),
        line_share(model, text, best_path=True).alias("content_share"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.select(id_col, "_n.*", failed.alias("base_failed"), "content_share").withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE)
    )

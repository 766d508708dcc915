"""Features of text lines, and fitting a line model from document labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import crf
from touchline.llm.texts import SPACE, Texts, count_in, mix, owner, repeated, slices

# Characters that running text seldom has.
SYMBOLS = "#*$%&|<>"

FIT_DOCUMENTS = 4000
FIT_PIECES = 20_000
PIECE_LINES = 32


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL, _UPPER, _LETTER, _DIGIT, _LOUD = (
    _marks(x)
    for x in (SYMBOLS, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "0123456789", "!?=_{}[]\\~^")
)


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, each text's first line, and the lines' lengths in bytes.

    A line is described by its own shape (words, symbols, capitals, digits,
    words that repeat the one before, being a copy of an earlier line) and by
    the same features of the lines before and after it.
    """
    word, word_end, word_first = texts.words()
    start, end, first = texts.lines()
    words = np.searchsorted(word, end) - np.searchsorted(word, start)
    kept = words > 0
    total = np.concatenate([[0], np.cumsum(kept)])
    start, end, words, first = start[kept], end[kept], words[kept], total[first]
    data = texts.data
    h = mix(texts.hashes(word, word_end) + owner(word_first).astype(np.uint64))
    stutter = np.zeros(len(data), bool)
    if len(h):
        stutter[word[1:][h[1:] == h[:-1]]] = True
    copied = repeated(mix(texts.hashes(start, end) + owner(first).astype(np.uint64)))[1]
    letters = count_in(_LETTER[data], start, end)
    own = np.stack(
        [
            np.log1p(words) / 5,
            np.minimum(count_in(_SYMBOL[data], start, end) / words, 3),
            np.minimum(count_in(_LOUD[data], start, end) / words, 3),
            count_in(_UPPER[data], start, end) / np.maximum(letters, 1),
            np.minimum(count_in(_DIGIT[data], start, end) / words, 3),
            count_in(stutter, start, end) / words,
            copied,
        ],
        axis=1,
    ).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = np.diff(first) > 0
    before[first[:-1][filled]] = after[first[1:][filled] - 1] = 0
    return np.concatenate([own, before, after], axis=1), first, end - start


N_FEATURES = 21


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column(0)):
            x, first, _ = line_features(texts)
            label = batch.column(1).slice(row, len(texts)).to_pylist()
            cuts = [(x[i : min(i + PIECE_LINES, b)].tobytes(), y) for a, b, y in zip(first, first[1:], label) for i in range(a, b, PIECE_LINES)]
            yield pa.RecordBatch.from_arrays([pa.array([c[0] for c in cuts], pa.binary()), pa.array([c[1] for c in cuts], pa.int32())], ["x", "label"])


def fit_line_model(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
    max_documents: int = FIT_DOCUMENTS, max_pieces: int = FIT_PIECES,
) -> crf.Crf:
    """Fit the line model on a bounded sample of labelled documents.

    Every line takes its document's label.  ``max_documents`` bounds the
    documents (chosen by a hash of their id) and ``max_pieces`` the chains of
    ``PIECE_LINES`` lines that reach the driver.  Rows without id or label are
    ignored; an id with several labels counts with the highest.  With no
    labelled lines the model says even odds.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(F.col(label_col).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_documents)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    pieces = (
        texts.join(F.broadcast(chosen), "_id").select("_text", "_label")  # at most max_documents rows
        .mapInArrow(_pieces, "x binary, label int")
        .orderBy(F.xxhash64("x"), "x").limit(max_pieces).toArrow()
    )
    if not pieces.num_rows:
        return crf.Crf(np.zeros(N_FEATURES + 1), np.zeros((2, 2)))
    chains = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in pieces["x"].to_pylist()]
    size = np.array([len(c) for c in chains])
    y = np.repeat(np.array(pieces["label"].to_pylist()), size)
    return crf.fit(np.concatenate(chains).astype(float), np.concatenate([[0], np.cumsum(size)]), y)


def line_share(model: crf.Crf, text: Column, best_path: bool) -> Column:
    """Length-weighted share of good lines in each text, 0 for texts without a word.

    Sums the lines' probabilities, or with ``best_path`` the lengths of the
    lines that the Viterbi path calls good.
    """

    def score(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for row, texts in slices(column):
            x, first, size = line_features(texts)
            odds = model.log_odds(x, first, best_path)
            good = (odds >= 0) if best_path else crf.sigmoid(odds)
            doc = owner(first)
            weight = np.bincount(doc, size, len(texts))
            out[row : row + len(texts)] = np.bincount(doc, size * good, len(texts)) / np.maximum(weight, 1)
        return pa.array(np.clip(out, 0, 1))

    return F.arrow_udf(score, "double")(text)

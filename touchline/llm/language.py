"""Language of a text by cross-parsing: how few phrases of a language's own sample does it take?"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.quality import held_out
from touchline.llm.texts import slices

SAMPLE_TEXTS = 24
SAMPLE_CHARS = 4000
PIECE_BYTES = 256
UNKNOWN = "und"


def _letters_only(data: np.ndarray) -> np.ndarray:
    """Bytes of letters as they are, all others as a space."""
    return np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, 32)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return moves


def parser_table(text: bytes, codes: np.ndarray) -> np.ndarray:
    """The automaton as one flat table for greedy parsing.

    Entry ``state * width + code`` holds twice the next state's row, plus 1 if
    the longest match ended and the byte begins a new phrase.
    """
    width = int(codes.max()) + 1
    moves = suffix_automaton(text)
    start = np.zeros(width, np.int64)
    for c, to in moves[0].items():
        start[codes[c]] = to
    table = np.tile(start * width * 2 + 1, (len(moves), 1))
    for state, row in enumerate(moves):
        for c, to in row.items():
            table[state, codes[c]] = to * width * 2
    return table.astype(np.int32).ravel()


class Parsers:
    """A parser for each language, from its sample of text."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.codes = np.zeros(256, np.uint8)
        known = np.unique(np.frombuffer(b"".join(samples.values()), np.uint8))
        self.codes[known] = np.arange(1, len(known) + 1)
        self.tables = [parser_table(samples[x], self.codes) for x in self.languages]
        self.scale = np.array([np.log2(max(2, len(samples[x]))) for x in self.languages])

    def phrase_bits(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases of each text in each language times the bits that name a phrase: (text, language).

        Texts are parsed whole, in pieces of ``PIECE_BYTES`` side by side.
        """
        code = self.codes[_letters_only(data)].astype(np.int64)
        size = np.diff(bounds)
        pieces = -(-size // PIECE_BYTES)
        doc = np.repeat(np.arange(len(size)), pieces)
        at = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = bounds[:-1][doc] + at * PIECE_BYTES
        length = np.minimum(PIECE_BYTES, bounds[1:][doc] - start)
        order = np.argsort(-length, kind="stable")
        doc, start, length = doc[order], start[order], length[order]
        live = np.searchsorted(-length, -np.arange(PIECE_BYTES), "left")
        out = np.zeros((len(size), len(self.languages)))
        for k, table in enumerate(self.tables):
            row, phrases = np.zeros(len(doc), np.int64), np.ones(len(doc), np.int64)
            for step in range(int(length[0]) if len(length) else 0):
                n = live[step]
                entry = table[row[:n] + code[start[:n] + step]]
                phrases[:n] += entry & 1
                row[:n] = entry >> 1
            out[:, k] = np.bincount(doc, phrases, len(size)) * self.scale[k]
        return out


def learn_parsers(docs: DataFrame, text_col: str, lang_col: str, order_col: str) -> Parsers:
    """Learn from up to ``SAMPLE_TEXTS`` texts of each language, chosen by a hash of their id.

    Texts of up to ``SAMPLE_CHARS`` characters come first.  Where a language has
    too few, that many characters of longer ones serve too, from their first letter on.
    """
    by = Window.partitionBy("lang").orderBy("long", F.xxhash64("id"), "text")
    texts = docs.select(F.col(lang_col).alias("lang"), F.col(order_col).alias("id"), F.lower(F.col(text_col)).alias("text"))
    long = F.length("text") > SAMPLE_CHARS
    passage = F.when(long, F.substring(F.regexp_replace("text", r"^\P{L}++", ""), 1, SAMPLE_CHARS)).otherwise(F.col("text"))
    usable = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "id", long.alias("long"), passage.alias("text"))
    samples: dict[str, bytes] = {}
    for lang, text in usable.withColumn("n", F.row_number().over(by)).where(F.col("n") <= SAMPLE_TEXTS).orderBy("lang", "n").select("lang", "text").collect():
        samples[lang] = samples.get(lang, b"") + _letters_only(np.frombuffer(text.encode(), np.uint8)).tobytes() + b" "
    return Parsers(samples)


def identify_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict the language of every row: id, held_out, lang_pred and score.

    Learns from the labelled rows outside the held-out quarter of ids.  The
    score says by what share the best language's parse is shorter than the
    next one's (1 if only one language is known).  Texts that are null or have
    no letter are ``und`` with score 0, as is everything if no label is known.
    """
    parsers = learn_parsers(docs.where(~F.coalesce(held_out(id_col), F.lit(False))), text_col, lang_col, id_col)
    context = docs.sparkSession.sparkContext
    # Plain arrays, as broadcasts do not carry code.
    shared = context.broadcast(vars(parsers))
    fields = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(column: pa.Array) -> pa.Array:
        known = Parsers.__new__(Parsers)
        vars(known).update(shared.value)
        names, scores = [], []
        for _, texts in slices(column):
            bits = known.phrase_bits(texts.data, texts.bounds)
            best = bits.argmin(axis=1)
            low = bits[np.arange(len(bits)), best]
            bits[np.arange(len(bits)), best] = np.inf
            names += [known.languages[k] for k in best]
            scores += (1 - low / np.maximum(bits.min(axis=1), 1e-9)).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], fields=list(fields))

    text = F.col(text_col)
    told = text.isNotNull() & text.rlike(r"\p{L}")
    guess = F.arrow_udf(predict, "struct<lang: string, score: double>")(F.lower(text)) if parsers.languages else F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return docs.select(F.col(id_col), F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"), F.coalesce(told, F.lit(False)).alias("_told"), guess.alias("_g")).select(
        id_col, "held_out", F.when(F.col("_told"), F.col("_g.lang")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("_told"), F.col("_g.score")).otherwise(0.0).alias("score")
    )

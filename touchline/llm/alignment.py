"""Align the tokens that two tokenizers make of the same text, and count which tokens meet.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text falls into groups: one token facing one token nearly always,
several where the tokenizers disagree.  The alignment jumps over the
one-to-one stretches and only walks through the rest token by token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.session import run_dir

SLICE_CHARS = 1 << 20
# Pairs with at least one in this many of all links are looked up in memory, so there are at most as many.
FREQUENT = 100_000
# Stretches shorter than this are compared token by token.
PROBE = 4

# How byte-level vocabularies of this kind cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern's matcher runs out of stack on longer white space; texts that hold it are read by the slower library.
_LONG_SPACE = re.compile(r"\s{10000}")

# They write printable Latin-1 characters as themselves and number the other bytes from 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(c): c for c in _PRINTABLE} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in _PRINTABLE)}


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups of more than two tokens between two rising sequences of token ends, the last ones equal.

    Returns index ranges: from, to in a; from, to in b.  All tokens between the
    groups face one token each.  While tokens do, doubling probes compare both
    sequences at the present shift of their indices and jump; a group is walked
    through end by end, and sets the next shift.
    """
    found, i, j, n = [], 0, 0, len(a)
    while i < n:
        if a[i] == b[j]:
            step = PROBE
            while i < n and a[i : i + step] == b[j : j + step]:
                i, j, step = i + step, j + step, step * 2
            while step > PROBE:
                step //= 2
                if a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
            while i < n and a[i] == b[j]:
                i += 1
                j += 1
        else:
            x, y = i, j
            while (end := a[x]) != (other := b[y]):
                if end < other:
                    x += 1
                else:
                    y += 1
            found.append((i, x + 1, j, y + 1))
            i, j = x + 1, y + 1
    return found


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentence piece: U+2581 is a space, <0xHH> one byte."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("\u2581", " ").encode()


class Aligned(NamedTuple):
    """Some texts' tokens one after the other, as ids, with the token number that each text starts at."""

    a: np.ndarray
    b: np.ndarray
    a_from: np.ndarray
    b_from: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


class Pair:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        described = json.loads(byte_bpe)
        self.described = byte_bpe
        special = {t["content"] for t in described.get("added_tokens", [])}
        # Merges are numbered in the order in which they apply, so ids serve as ranks.
        ranks = {bytes(map(_BYTES.__getitem__, t)): k for t, k in described["model"]["vocab"].items() if t not in special}
        self.first = tiktoken.Encoding("aligned", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a[k] = token
        self.b = [piece_bytes(self.second.id_to_piece(k)) for k in range(self.second.get_piece_size())]
        self.a_size, self.b_size = (np.array([*map(len, t)], np.int64) for t in (self.a, self.b))
        # Ids as text, followed by what may come behind them.
        self.size = max(len(self.a), len(self.b))
        self.names = [f"{k}{mark}" for mark in ",|;" for k in range(self.size)]

    def ids(self, text: str) -> list[int]:
        """The byte-level tokens of a text."""
        if _LONG_SPACE.search(text):
            slow = tokenizers.Tokenizer.from_str(self.described)
            slow.encode_special_tokens = True
            return slow.encode(text, add_special_tokens=False).ids
        return self.first.encode_ordinary(text)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Token ids of each text; none where the tokens do not give back the text behind a space."""
        for text, b in zip(texts, self.second.encode(texts, num_threads=1)):
            a, data = self.ids(" " + text), b" " + text.encode()
            whole = len(data) > 1 and b"".join(map(self.a.__getitem__, a)) == data == b"".join(map(self.b.__getitem__, b))
            yield (a, b) if whole else ([], [])

    def align(self, texts: list[str]) -> Aligned:
        """Tokens of all texts with the group that each belongs to, and the tokens at both ends of every link."""
        encoded = [*self.encode(texts)]
        a, b = (np.array([k for ids in side for k in ids], np.int64) for side in zip(*encoded))
        a_from, b_from = (np.cumsum([0, *map(len, side)]) for side in zip(*encoded))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        i, i_to, j, j_to = np.array(irregular_groups(a_end.tolist(), b_end.tolist()), np.int64).reshape(-1, 4).T
        # A token opens a group unless it lies further inside an irregular one.
        inside_a, inside_b = _covered(i + 1, i_to, len(a)), _covered(j + 1, j_to, len(b))
        a_group, b_group = np.cumsum(~inside_a) - 1, np.cumsum(~inside_b) - 1
        # Outside irregular groups tokens are linked one to one; inside, each end closes one link.
        plain_a, plain_b = ~_covered(i, i_to, len(a)), ~_covered(j, j_to, len(b))
        ends = np.union1d(a_end[~plain_a], b_end[~plain_b])
        left = np.concatenate([np.flatnonzero(plain_a), np.searchsorted(a_end, ends)])
        right = np.concatenate([np.flatnonzero(plain_b), np.searchsorted(b_end, ends)])
        return Aligned(a, b, a_from, b_from, a_group, b_group, (left, right))

    def groups(self, t: Aligned) -> list[str]:
        """Each text's groups as text."""
        last_a, last_b = (np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in (t.a_group, t.b_group))
        order = np.argsort(np.concatenate([2 * t.a_group, 2 * t.b_group + 1]), kind="stable")
        marked = np.concatenate([t.a + last_a * self.size, t.b + last_b * 2 * self.size])[order].tolist()
        bounds = (t.a_from + t.b_from).tolist()
        return ["".join(map(self.names.__getitem__, marked[x:y]))[:-1] for x, y in zip(bounds, bounds[1:])]


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Marks of the positions inside any of the ranges, which do not overlap."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps)[:n] > 0


def _parts(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of bounded size, each with its first row."""
    row, run, size = 0, [], 0
    for k, text in enumerate(column):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= SLICE_CHARS:
            yield row, run
            row, run, size = k + 1, [], 0
    if run:
        yield row, run


def _counted(t: Aligned) -> pa.Array:
    """Every text's different links with their number."""
    left, right = t.links
    owner = np.searchsorted(t.a_from, left, "right") - 1
    # Token ids stay below 2^20, so text and both ids fit one key.
    keys, n = np.unique(owner << 40 | t.a[left] << 20 | t.b[right], return_counts=True)
    low = (1 << 20) - 1
    pairs = pa.StructArray.from_arrays([pa.array((keys >> 20 & low).astype(np.int32)), pa.array((keys & low).astype(np.int32)), pa.array(n.astype(np.int32))], ["a", "b", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(keys >> 40, np.arange(len(t.a_from))).astype(np.int32)), pairs)


def align_texts(docs: DataFrame, byte_bpe: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (a tokenizers JSON file) and of a sentence-piece model.

    One row per row of ``docs``: id; n_a and n_b, the tokens of either; n_groups;
    groups, the ids as text (``a1,a2|b1;a3|b2``); and links, the different pairs of
    overlapping tokens (a, b) with their number n.  The first tokenizer reads the
    text behind a space, which the second adds itself.  Texts that are null or
    empty, or that either tokenizer alters, have no tokens.  The names of special
    tokens inside texts are plain text.
    """
    with open(byte_bpe, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = Pair(*files.value)
        for batch in batches:
            for row, texts in _parts(batch.column(1)):
                t = pair.align(texts)
                opened = np.searchsorted(t.a_from, np.flatnonzero(np.diff(t.a_group, prepend=-1)), "right") - 1
                sizes = np.diff(t.a_from), np.diff(t.b_from), np.bincount(opened, minlength=len(texts))
                columns = [batch.column(0).slice(row, len(texts)), *map(pa.array, sizes), pa.array(pair.groups(t), pa.string()), _counted(t)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_a", "n_b", "n_groups", "groups", "links"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_a long, n_b long, n_groups long, groups string, links array<struct<a int, b int, n int>>"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def weigh_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Replace ``links`` by how usual they are: n_links, n_best and count_sum.

    A pair of tokens counts as often as it is linked in all rows.  n_best is the
    number of a row's links whose count is the highest of their token b, ties
    included; count_sum adds the counts of its links.  Pairs that hold a good share
    of all links are few and looked up in memory, the others by a shuffle, so no
    usual pair gathers its rows in one task.
    """
    spark, out = aligned.sparkSession, run_dir(aligned.sparkSession, "links")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    links = rows.select("_row", F.inline("links"))
    highest = F.max("total").over(Window.partitionBy("b"))
    links.groupBy("a", "b").agg(F.sum("n").alias("total")).withColumn("best", F.col("total") == highest).write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    usual = F.col("total") * frequent >= (pairs.agg(F.sum("total")).first()[0] or 0)
    looked = links.join(F.broadcast(pairs.where(usual)), ["a", "b"], "left")
    rare = looked.where("total is null").select("_row", "a", "b", "n").join(pairs.where(~usual), ["a", "b"])
    sums = [F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")]
    parts = looked.where("total is not null").groupBy("_row").agg(*sums).union(rare.groupBy("_row").agg(*sums))
    names = ["n_links", "n_best", "count_sum"]
    found = parts.groupBy("_row").agg(*(F.sum(c).alias(c) for c in names))
    return rows.drop("links").join(found, "_row", "left").drop("_row").fillna(0, names)

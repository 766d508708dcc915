"""Rank all documents for each of many stated queries, by the terms they share.

Documents are read in blocks.  A block keeps a posting list for every asked
term: the documents that hold it and what it adds to their score, with a
sparse table that gives the largest addition within any range.  The sum of
these maxima bounds every score in an interval of documents.  The search always
splits the interval with the highest bound, at the document of the largest
addition, and leaves alone all intervals that cannot reach the best results.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.texts import Texts, owner, slices

BEST = 10
BLOCK_BYTES = 4 << 20
QUERY_BYTES = 1 << 20
# Intervals split at a time, best first.
WAVE = 64

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_NO_ID = np.iinfo(np.int64).max


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (letters, digits and whatever is not ASCII; A-Z as lower case) and each text's first one."""
    folded = Texts(_FOLD[texts.data], texts.bounds)
    start, end, first = folded.runs(_TERM[folded.data])
    return folded.hashes(start, end), first


class Queries(NamedTuple):
    """Queries by id: all their terms in order, and each query's places among them."""

    ids: list
    terms: np.ndarray
    places: list[np.ndarray]


class Weights(NamedTuple):
    """What all documents together say: documents with a term, terms with repeats, and each asked term's weight."""

    documents: int
    length: int
    weight: np.ndarray


class Block:
    """Posting lists of some documents in the order of their ids."""

    def __init__(self, texts: Texts, ids: np.ndarray, terms: np.ndarray, weights: Weights):
        order = np.argsort(ids, kind="stable")
        self.ids, self.size = ids[order], len(ids)
        place = np.empty(self.size, np.int64)
        place[order] = np.arange(self.size)
        words, first = terms_of(texts)
        length = np.diff(first)[order]
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        asked = terms[at] == words
        self.keys, n = np.unique(at[asked] * self.size + place[owner(first)[asked]], return_counts=True)
        term, doc = np.divmod(self.keys, self.size)
        share = 10 + 90 * length * weights.documents // max(weights.length, 1)
        self.adds = weights.weight[term] * (1_000_000_000 * n // (1000 * n + 8 * share[doc]))
        self.lists = np.searchsorted(self.keys, np.arange(len(terms) + 1) * self.size)
        self.table = [np.arange(len(self.keys))]
        while 2 << (level := len(self.table) - 1) <= np.diff(self.lists).max(initial=0):
            low, high = self.table[-1][: -(1 << level)], self.table[-1][1 << level :]
            self.table.append(np.where(self.adds[high] > self.adds[low], high, low))
        self.flat = np.concatenate(self.table)
        self.level_at = np.cumsum([0, *map(len, self.table)])

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The posting with the largest addition from ``low`` to before ``high``, which is not empty."""
        level = np.frexp((high - low).astype(float))[1] - 1
        one = self.flat[self.level_at[level] + low]
        other = self.flat[self.level_at[level] + high - (1 << level)]
        return np.where(self.adds[other] > self.adds[one], other, one)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals given by their ranges in each posting list: the most that a document scores, and where to split."""
        filled = high > low
        best = np.zeros(low.shape, np.int64)
        best[filled] = self.largest(low[filled], high[filled])
        adds = np.where(filled, self.adds[best], 0)
        at = adds.argmax(axis=1)
        return adds.sum(axis=1), self.keys[best[np.arange(len(at)), at]] % self.size

    def search(self, terms: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge this block's documents into the ``k`` best (scores, ids) so far; ties go to the smaller id."""
        terms = terms[self.lists[terms + 1] > self.lists[terms]]
        if not len(terms):
            return scores, ids
        low, high = self.lists[terms][None], self.lists[terms + 1][None]
        start = np.zeros(1, np.int64)
        bound, split = self.bounds(low, high)
        wave = 1
        while True:
            if len(scores) == k:
                open_ = (bound > scores[-1]) | ((bound == scores[-1]) & (self.ids[start] < ids[-1]))
            else:
                open_ = bound > 0
            if not open_.any():
                return scores, ids
            keep = np.flatnonzero(open_)
            keep = keep[np.argsort(-bound[keep], kind="stable")]
            now, later = keep[:wave], keep[wave:]
            wave = min(2 * wave, WAVE)
            at = np.searchsorted(self.keys, terms * self.size + split[now][:, None])
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == terms * self.size + split[now][:, None]
            exact = np.where(held, self.adds[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1)
            scores, ids = best_of(np.append(scores, exact), np.append(ids, self.ids[split[now]]), k)
            new_low, new_high = np.concatenate([low[now], at + held]), np.concatenate([at, high[now]])
            new_bound, new_split = self.bounds(new_low, new_high)
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
            start = np.concatenate([start[later], start[now], np.minimum(split[now] + 1, self.size - 1)])
            bound, split = np.append(bound[later], new_bound), np.append(split[later], new_split)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0, equal ones by rising id."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _blocks(queries: DataFrame, id_col: str, text_col: str, max_bytes: int) -> Iterator[Queries]:
    """Read the queries in blocks of bounded size; rows with the same id are one query."""

    def block() -> Queries:
        found = [np.unique(terms_of(texts)[0]) for text in texts_ for _, texts in slices(pa.array([text]))]
        terms = np.unique(np.concatenate(found))
        return Queries(ids, terms, [np.searchsorted(terms, f) for f in found])

    ids, texts_, size = [], [], 0
    joined = queries.where(F.col(text_col).isNotNull()).groupBy(id_col).agg(F.concat_ws("\n", F.collect_set(text_col)))
    for row in joined.toLocalIterator():
        ids.append(row[0])
        texts_.append(row[1])
        size += len(row[1].encode())
        if size >= max_bytes:
            yield block()
            ids, texts_, size = [], [], 0
    if ids:
        yield block()


def weigh(docs: DataFrame, text_col: str, terms: np.ndarray) -> Weights:
    """Count all documents, their terms and the documents of each asked term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        n = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                words, first = terms_of(texts)
                at = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
                asked = terms[at] == words if len(terms) else np.zeros(len(words), bool)
                held = np.unique(at[asked] * len(texts) + owner(first)[asked]) // len(texts)
                n[:-2] += np.bincount(held, minlength=len(terms))
                n[-2:] += (np.diff(first) > 0).sum(), len(words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["term", "n"])

    total = docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = np.zeros(len(terms) + 2, np.int64)
    for row in total.collect():
        n[row.term] = row.n
    documents, length = map(int, n[-2:])
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(held) + 1))) for held in n[:-2]]
    return Weights(documents, length, np.array(weight, np.int64))


def search(
    docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text", query_bytes: int = QUERY_BYTES, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each query's ``k`` highest-scoring documents: query id, rank (from 1), document id and score.

    A document's score adds up, over the query's different terms it holds, the
    term's weight (higher for rare terms) times a share that rises with its
    frequency and falls with the document's length, all in whole numbers.
    Equal scores are ranked by id, a null id last; ids are whole numbers.  Repeated
    rows are ranked each; null and empty texts never are.  Queries that share an id are
    one query, and are read in blocks, so any number can be given.
    """
    item_type = queries.select(query_id).limit(0).toArrow().schema.field(0).type
    schema = queries.select(query_id).schema.add(id_col, "long").add("score", "long")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(queries, query_id, query_text, query_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps((block, weigh(docs, text_col, block.terms))))
        found = found.union(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(_searcher(shared, k, schema.names, item_type, block_bytes), schema))
    best = Window.partitionBy(query_id).orderBy(F.desc("score"), F.asc_nulls_last(id_col))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(query_id, "rank", id_col, "score")


def _searcher(shared, k: int, names: list[str], item_type: pa.DataType, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = pickle.loads(shared.value)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        # Terms in every document weigh nothing.
        places = [p[weights.weight[p] > 0] for p in queries.places]
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for row, texts in slices(batch.column(1), block_bytes):
                if len(queries.terms):
                    block = Block(texts, ids[row : row + len(texts)], queries.terms, weights)
                    best = [block.search(p, k, *b) for p, b in zip(places, best)]
        item = [id_ for id_, (scores, _) in zip(queries.ids, best) for _ in scores]
        scores, ids = (np.concatenate([b[side] for b in best]) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item, item_type), pa.array(ids, pa.int64(), mask=ids == _NO_ID), pa.array(scores)], names)

    return run

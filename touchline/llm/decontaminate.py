"""Find benchmark items inside documents, also when some of their words were changed.

Texts are compared as sequences of words (letters and digits, lower case).
The CGK embedding walks over such a sequence and, at every step, writes down
the current word and then moves on or stays by a random bit that depends on
step and word.  Two sequences a few edits apart soon walk in step again, so
edit distance becomes Hamming distance, for which sampling positions is a
locality-sensitive hash.  Items are bounded in number and go to the tasks, so
documents are read once and never shuffled.
"""

from __future__ import annotations

import functools
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import Texts, mix, owner, slices

MIN_SIMILARITY = 0.8
RECALL = 0.99
STEPS = 16
SAMPLED = 4
TRIALS = 2000
BLOCK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_SLOTS = 1 << 22
_HOLDS = 1 << 12
# One odd multiplier for each step of each walk; the top bit of its product with a word decides to move on.
_TURNS = np.random.default_rng(11).integers(0, 1 << 63, (16, STEPS), np.uint64) * np.uint64(2) + np.uint64(1)


def measured_recall(samples: int, similarity: float, size: int, even: bool) -> float:
    """The share of random items of ``size`` words that samples find when words are replaced up to the limit.

    The edits are spread evenly or at random.  Windows of an item overlap and
    samples share walks, so this is measured rather than multiplied.  Two
    standard errors are taken off.
    """
    rng = np.random.default_rng(5)
    edits = math.floor((1 - similarity) * size + 1e-9)
    items, edited = rng.integers(0, 1 << 63, (2, TRIALS, size + STEPS), np.uint64)
    changed = np.zeros((TRIALS, size + STEPS), bool)
    # Walks that leave the item meet other words.
    changed[:, size:] = True
    at = (np.arange(1, edits + 1) * (size + 1) // (edits + 1) - 1)[None] if even else rng.random((TRIALS, size)).argsort(axis=1)[:, :edits]
    changed[np.arange(TRIALS)[:, None], at] = True
    edited = np.where(changed, edited, items)
    same = _samples(items.ravel(), samples)[0] == _samples(edited.ravel(), samples)[0]
    found = same.reshape(samples, TRIALS, -1)[:, :, : size - STEPS // 2].any(axis=(0, 2)).mean()
    return float(found - 2 * math.sqrt(found * (1 - found) / TRIALS))


@functools.cache
def repeats_for(recall: float, similarity: float, shortest: int) -> int:
    """Samples needed so that items from ``shortest`` words on, edited up to the limit, are found with probability ``recall``.

    The hardest items are the shortest, and the next ones that may have one more edit.
    """
    limits = {n: math.floor((1 - similarity) * n + 1e-9) for n in range(shortest, 2 * shortest)}
    sizes = [shortest, *[n for n in limits if limits[n] > limits[shortest]][:1]]
    strides = STEPS // SAMPLED
    most = len(_TURNS) * strides
    for samples in range(strides, most, strides):
        if all(measured_recall(samples, similarity, n, even) >= recall for n in sizes for even in (True, False)):
            return samples
    return most


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, each text's first word, and the words' lengths."""
    folded = Texts(_FOLD[texts.data], texts.bounds)
    start, end, first = folded.runs(_WORD[folded.data])
    return folded.hashes(start, end), first, end - start


def _samples(words: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled keys of the embedding of the window at every word, one row per sample; and where each last walk ends."""
    at = np.arange(len(words))
    padded = np.concatenate([words, np.zeros(1, np.uint64)])
    strides = STEPS // SAMPLED
    keys = []
    for sample in range(repeats):
        walk, phase = divmod(sample, strides)
        if phase == 0:
            at = np.arange(len(words))
            tables = [np.zeros(len(words), np.uint64) for _ in range(min(strides, repeats - sample))]
            for step in range(STEPS):
                word = padded[at]
                if step % strides < len(tables):
                    table = tables[step % strides]
                    table *= np.uint64(0x9E3779B97F4A7C15)
                    table += word
                at = np.minimum(at + ((word * _TURNS[walk, step]) >> np.uint64(63)).astype(np.int64), len(words))
            keys += tables
    return np.stack([mix(k + np.uint64(i)) for i, k in enumerate(keys)]) if len(words) else np.zeros((repeats, 0), np.uint64), at


def edits_within(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest word edits that turn the item into some part of the region."""
    position = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for word in item:
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (region != word))
        row = np.minimum.accumulate(step - position) + position
    return int(row.min())


class Items:
    """Benchmark items by id, with the sampled keys of their windows."""

    def __init__(self, ids: list, texts: list[str], similarity: float, recall: float):
        self.ids, self.words, lengths, keys, entries = [], [], [], [], []
        for id_, text in zip(ids, texts):
            _, one = next(slices(pa.array([text])))
            words, _, length = _words(one)
            if len(words):
                self.ids.append(id_)
                self.words.append(words)
                lengths.append(length)
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.limits = np.floor((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        long = [len(w) for w in self.words if len(w) >= STEPS]
        self.repeats = repeats_for(recall, similarity, min(long, default=STEPS))
        for k, words in enumerate(self.words):
            if len(words) >= STEPS:
                found, _ = _samples(words, self.repeats)
                # A walk that may leave the item would depend on what follows it.
                for at in range(len(words) - STEPS // 2):
                    keys += found[:, at].tolist()
                    entries += [(k, at)] * self.repeats
            else:
                # Too short for a walk: of limit + 1 words one is unchanged, so the longest serve as keys.
                for at in np.argsort(-lengths[k], kind="stable")[: self.limits[k] + 1]:
                    keys.append(int(words[at]))
                    entries.append((k, int(at)))
        order = np.argsort(np.array(keys, np.uint64), kind="stable")
        self.keys = np.array(keys, np.uint64)[order]
        self.entries = np.array(entries, np.int64).reshape(-1, 2)[order]
        self.holds = np.zeros((len(self.words), _HOLDS), bool)
        for k, words in enumerate(self.words):
            self.holds[k, words & np.uint64(_HOLDS - 1)] = True
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.keys & np.uint64(_SLOTS - 1)] = True

    def find(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """Each item within its edit limit in each text: (text, item, edits)."""
        words, first, _ = _words(texts)
        if not len(words) or not len(self.keys):
            return
        found, _ = _samples(words, self.repeats)
        doc = owner(first)
        hits = []
        for keys in (*found, words):
            at = np.flatnonzero(self.slots[keys & np.uint64(_SLOTS - 1)])
            low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
            n = high - low
            at, entry = np.repeat(at, n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            item, offset = self.entries[entry].T
            hits.append(np.stack([doc[at], item, at - offset]))
        text, item, start = np.concatenate(hits, axis=1)
        step = self.limits[item] + 1
        text, item, block = np.unique(np.stack([text, item, start // step], axis=1), axis=0).T
        start = block * (self.limits[item] + 1)
        low = np.maximum(first[text], start - self.limits[item])
        high = np.minimum(first[text + 1], start + 2 * self.limits[item] + self.sizes[item] + 1)
        shared = np.zeros(len(low), np.int64)
        for k in range(int((high - low).max(initial=0))):
            shared += (low + k < high) & self.holds[item, words[np.minimum(low + k, len(words) - 1)] & np.uint64(_HOLDS - 1)]
        best: dict[tuple[int, int], int] = {}
        for k in np.flatnonzero(shared >= self.sizes[item] - self.limits[item]):
            pair = int(text[k]), int(item[k])
            if best.get(pair) != 0 and (edits := edits_within(self.words[pair[1]], words[low[k] : high[k]])) <= self.limits[pair[1]]:
                best[pair] = min(edits, best.get(pair, edits))
        yield from ((t, k, edits) for (t, k), edits in sorted(best.items()))


def _blocks(items: DataFrame, id_col: str, text_col: str, similarity: float, recall: float, block_bytes: int) -> Iterator[Items]:
    """Read the items in blocks of bounded size, one after the other."""
    ids, texts, size = [], [], 0
    for row in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
        if size >= block_bytes:
            yield Items(ids, texts, similarity, recall)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts, similarity, recall)


def _share(frame: DataFrame, items: Items) -> Broadcast:
    """Send items to the tasks together with their code."""
    return frame.sparkSession.sparkContext.broadcast(cloudpickle.dumps(items))


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    similarity: float = MIN_SIMILARITY, recall: float = RECALL, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per row of ``docs`` and item found in it: id, item, edits and item_words.

    An item is found if at most ``1 - similarity`` of its words need an edit.
    Null texts, texts and items without a word give no row; repeated rows each
    give theirs.  Items are matched in blocks of ``block_bytes``, so any number
    of them can be given.
    """
    schema = docs.select(F.col(id_col)).schema.add(items.select(F.col(item_col)).schema[0]).add("edits", "integer").add("item_words", "integer")
    item_type = items.select(item_col).limit(0).toArrow().schema.field(0).type
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items, item_col, text_col, similarity, recall, block_bytes):
        shared = _share(docs, block)
        out = out.union(docs.select(id_col, text_col).mapInArrow(_finder(shared, schema.names, item_type), schema))
    return out


def _finder(shared, names: list[str], item_type: pa.DataType):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = pickle.loads(shared.value)
        for batch in batches:
            rows = [(row + t, items.ids[k], e, len(items.words[k])) for row, texts in slices(batch.column(1)) for t, k, e in items.find(texts)]
            at, item, edits, size = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, item_type), pa.array(edits, pa.int32()), pa.array(size, pa.int32())], names)

    return find


def contaminated(items: DataFrame, text_col: str = "text", item_col: str = "item_id", similarity: float = MIN_SIMILARITY, recall: float = RECALL):
    """A function from a text column to a flag: does the text hold any item?"""
    blocks = [_share(items, b) for b in _blocks(items, item_col, text_col, similarity, recall, BLOCK_BYTES)]

    def flag(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column), bool)
        for block in blocks:
            found = pickle.loads(block.value)
            for row, texts in slices(column):
                out[[row + t for t, _, _ in found.find(texts)]] = True
        return pa.array(out)

    def held(text: Column) -> Column:
        return F.arrow_udf(flag, "boolean")(text)

    return held

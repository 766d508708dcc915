"""Remove byte strings that occur earlier in the corpus, found by merging Burrows-Wheeler transforms.

Sorting every suffix of a corpus in one place is out of the question, so the
work is dealt out by content.  Every string of ``LENGTH`` bytes is named by
the least hash of the grams in it.  Equal strings have equal names; neighbours
mostly share one, which makes runs.  Only runs whose name occurs again, or whose text repeats
itself, go on, and of runs with equal bytes only the first.  What is left, the places where
texts begin to agree or differ, goes to the tasks by name.

There, shards of runs are sorted into Burrows-Wheeler transforms, which are
then merged: starting with one shard after the other, each round reads the
transforms in the present interleaving and deals their symbols stably, which
orders the interleaving by one more symbol.  A symbol is the few bytes before a
place, not just one, which saves rounds.  Rows that stay together for
``LENGTH`` bytes share a common prefix of that length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.texts import Texts, slices
from touchline.session import shared_dir

LENGTH = 100
GRAM = 32
SHARD_BYTES = 1 << 17
MERGE_BYTES = 1 << 18


def runs_of(texts: Texts, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one name: name, text, first start in it, number of starts, hash of the bytes, whether the naming gram recurs in it."""
    n = len(texts.data) - length + 1
    if n <= 0:
        return (*(np.zeros(0, np.int64) for _ in range(5)), np.zeros(0, bool))
    at = np.arange(len(texts.data) - gram + 1)
    grams = least = texts.hashes(at, at + gram)
    width, wanted = 1, length - gram + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))[:n]
    whole = np.arange(n) + length <= texts.bounds[1:][doc]
    edge = np.ones(n, bool)
    edge[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | ~whole[:-1]
    start = np.flatnonzero(edge & whole)
    stop = np.append(np.flatnonzero(edge | ~whole), n)
    count = stop[np.searchsorted(stop, start, "right")] - start
    print_ = texts.hashes(start, start + count + length - 1)
    recurs = _recurs(grams, least[start], start, start + count + length - gram)
    return least[start].view(np.int64), doc[start], start - texts.bounds[doc[start]], count, print_.view(np.int64), recurs


def _recurs(grams: np.ndarray, name: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Does a name occur twice or more among the grams from start to stop?"""
    slot = np.zeros(1 << 20, bool)
    mask = np.uint64(len(slot) - 1)
    slot[name & mask] = True
    at = np.flatnonzero(slot[grams & mask])
    names, of = np.unique(name, return_inverse=True)
    rank = np.minimum(np.searchsorted(names, grams[at]), max(len(names) - 1, 0))
    at, rank = (x[names[rank] == grams[at]] for x in (at, rank)) if len(names) else (at[:0], rank[:0])
    found = np.append(np.sort(rank * len(grams) + at), [np.iinfo(np.int64).max] * 2)
    return found[np.searchsorted(found, of * len(grams) + start) + 1] < of * len(grams) + stop


def transform(symbols: np.ndarray, after: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Sort the rotations of terminated strings within each shard, by prefix doubling; returns their positions."""
    # Six symbols fit one key beside the shard, so doubling starts from there.
    first, at = shard.astype(np.int64), np.arange(len(symbols))
    for _ in range(6):
        first, at = first * 257 + symbols[at], after[at]
    rank, after = np.unique(first, return_inverse=True)[1], at
    groups = 0
    while True:
        key = rank * len(rank) + rank[after]
        order = np.argsort(key, kind="stable")
        split = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty_like(rank)
        rank[order] = split
        # Equal strings never part, so it also ends when a doubling tells nothing new.
        if split[-1] in (len(rank) - 1, groups):
            return order
        groups, after = split[-1], after[after]


def contexts(symbols: np.ndarray, before: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The 1, 2, 4, ... bytes before each position, as ordered codes that fit 16 bits.

    Each width comes as the codes and, for each code, whether a string ends in it.
    """
    found = [(symbols[before].astype(np.uint16), np.arange(257) == 0)]
    while 1 << len(found) <= LENGTH:
        code, ends = found[-1]
        pair = code[before].astype(np.uint32) << np.uint32(16) | code
        pairs, wider = np.unique(pair, return_inverse=True)
        if len(pairs) > 1 << 16:
            break
        found.append((wider.astype(np.uint16), ends[pairs >> np.uint32(16)] | ends[pairs & np.uint32(0xFFFF)]))
        before = before[before]
    return found


def merge(symbols: np.ndarray, before: np.ndarray, shard: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' transforms to ``length`` bytes: all positions in order, and marks where the common prefix is shorter.

    A round deals by as many bytes at once as ``contexts`` has codes for.
    """
    source = shard[order]
    cuts = np.searchsorted(source, np.arange(1, source[-1] + 1))
    new = np.zeros(len(order), bool)
    new[:1] = True
    left = length
    for k, (code, ends) in reversed([*enumerate(contexts(symbols, before))]):
        rounds, left = divmod(left, 1 << k)
        shards = np.split(code[order], cuts)
        read = np.empty_like(code)
        for _ in range(rounds):
            # Each source's symbols in turn, where the interleaving names it.
            for n, own in enumerate(shards):
                read[source == n] = own
            dealt = np.argsort(read, kind="stable")
            block = np.cumsum(new, dtype=np.int32)[dealt]
            now, source = read[dealt], source[dealt]
            new = np.ones(len(order), bool)
            new[1:] = (now[1:] != now[:-1]) | (block[1:] != block[:-1]) | ends[now[1:]]
    row = np.empty_like(order)
    row[np.argsort(source, kind="stable")] = order
    return row, new


def later_starts(runs: list[bytes], place: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The starts (run, offset) of strings that also occur at an earlier place; ``place`` has each run's (id, text, start)."""
    size = np.array([len(r) + 1 for r in runs])
    end = np.cumsum(size)
    # UTF-8 has no byte 255, so 0 is free to end a run.
    symbols = np.frombuffer(b"\0".join(runs) + b"\0", np.uint8) + np.uint8(1)
    symbols[end - 1] = 0
    run = np.repeat(np.arange(len(runs)), size)
    after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
    after[end - 1], before[end - size] = end - size, end - 1
    shard = ((end - size) // max(SHARD_BYTES, -(-len(symbols) // 250))).astype(np.uint8)[run]
    at, new = merge(symbols, before, shard, transform(symbols, after, shard), length)
    block = np.cumsum(new)
    many = np.bincount(block)[block] > 1
    at, block = at[many], block[many]
    owner_ = run[at]
    offset = at - (end - size)[owner_]
    order = np.lexsort((place[owner_, 2] + offset, place[owner_, 1], place[owner_, 0], block))
    later = order[1:][block[order][1:] == block[order][:-1]]
    return owner_[later], offset[later]


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column(2)):
            name, doc, start, count, print_, recurs = runs_of(texts)
            of = pa.array(doc + row)
            yield pa.RecordBatch.from_arrays([pa.array(name), batch.column(0).take(of), batch.column(1).take(of), pa.array(start), pa.array(count), pa.array(print_), pa.array(recurs)], ["name", "id", "twin", "start", "n", "print", "recurs"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted runs of each text."""
    for batch in batches:
        rows = []
        for id_, twin, text, runs in zip(*(batch.column(k) for k in range(4))):
            data = text.as_py().encode()
            rows += [(r["name"], id_.as_py(), twin.as_py(), r["start"], data[r["start"] : r["start"] + r["n"] + LENGTH - 1]) for r in runs.as_py()]
        name, id_, twin, start, data = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(name, pa.int64()), pa.array(id_, pa.int64()), pa.array(twin, pa.int32()), pa.array(start, pa.int64()), pa.array(data, pa.binary())], ["name", "id", "twin", "start", "data"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs, sorted by name, in blocks of whole names; returns ranges of later starts."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        place = np.array([r[1:4] for r in rows], np.int64)
        run, offset = later_starts([r[4] for r in rows], place)
        order = np.lexsort((offset, run))
        run, offset = run[order], offset[order]
        edge = np.ones(len(run), bool)
        edge[1:] = (run[1:] != run[:-1]) | (offset[1:] != offset[:-1] + 1)
        first = np.flatnonzero(edge)
        size = np.diff(np.append(first, len(run)))
        id_, twin, start = place[run[first]].T
        return pa.RecordBatch.from_arrays([pa.array(id_), pa.array(twin.astype(np.int32)), pa.array(start + offset[first]), pa.array(size)], ["id", "twin", "start", "n"])

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held >= MERGE_BYTES and row[0] != rows[-1][0]:
                yield found(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[4])
    if rows:
        yield found(rows)


def _remaining(text: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove the bytes under all later strings of each text."""
    out = []
    for t, spans in zip(text, ranges):
        data, left, at, removed, count = (t.as_py() or "").encode(), hashlib.sha256(), 0, 0, 0
        for start, n in sorted((s["start"], s["n"]) for s in spans.as_py() or []):
            stop = start + n + LENGTH - 1
            if start > at or not count:
                left.update(data[at:start])
                count, at = count + 1, start
            removed += max(0, stop - at)
            at = max(at, stop)
        left.update(data[at:])
        out.append((len(data), removed, count, left.hexdigest()))
    columns = zip(*out) if out else [[]] * 4
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte under a string of ``LENGTH`` bytes that also starts earlier in the corpus.

    Earlier is a smaller id, or a smaller start in the same text; null ids come
    first.  Overlapping occurrences count, and matches never cross texts.
    Returns per row: id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the bytes left.  Null texts are empty.  Rows that repeat id
    and text are one document, each reported; different texts under one id are
    ordered by a checksum.
    """
    shared_dir(docs.sparkSession)
    text = F.col(text_col)
    no_id = F.lit(-(1 << 63))
    # Both joins below read this shuffled by the same keys, so it is shuffled once.
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("id"), F.hash(text).alias("twin"), text.alias("text"))
    named = rows.mapInArrow(_names, "name long, id long, twin int, start long, n long, print long, recurs boolean")
    by_name = Window.partitionBy("name")
    in_order = Window.partitionBy("name", "print").orderBy("id", "twin", "start")
    seen = (
        named.withColumn("nth", F.dense_rank().over(in_order))
        .withColumn("mixed", F.min("print").over(by_name) != F.max("print").over(by_name))
        .where("nth > 1 or mixed or recurs").select("name", "id", "twin", "start", "n", "nth").checkpoint()
    )
    wanted = seen.where("nth = 1").distinct().groupBy("id", "twin").agg(F.collect_list(F.struct("name", "start", "n")).alias("runs"))
    texts = rows.join(wanted, ["id", "twin"])
    cut = texts.select("id", "twin", "text", "runs").mapInArrow(_cut, "name long, id long, twin int, start long, data binary")
    dealt = cut.repartition("name").sortWithinPartitions("name")
    later = dealt.mapInArrow(_compare, "id long, twin int, start long, n long").union(seen.where("nth > 1").select("id", "twin", "start", "n"))
    ranges = later.distinct().groupBy("id", "twin").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    kept = F.arrow_udf(_remaining, "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>")
    return rows.join(ranges, ["id", "twin"], "left").select(F.nullif("id", no_id).cast(docs.schema[id_col].dataType).alias(id_col), kept("text", "ranges").alias("k")).select(id_col, "k.*")

"""Exact membership of URLs in long lists, with a cascade of Bloom filters instead of a join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import mix
from touchline.session import shared_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def keys_of(host: Column, path: Column, prefixes: list[int]) -> Column:
    """The host and its parent domains, each followed by the path's prefixes of the given lengths; longest first."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in prefixes)), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    return F.transform(F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), False), lambda s: s["key"])


def hash_of(key: Column) -> Column:
    """Two independent 64-bit hashes of a key."""
    return F.array(F.xxhash64(key), F.xxhash64(F.lit(1), key))


def _slots(pairs: np.ndarray, level: int, bits: int, probes: int) -> np.ndarray:
    """The probed bits of each key (rows of two hashes) in the filter of one level."""
    a, b = mix(pairs[:, 0] + np.uint64(level)), mix(pairs[:, 1] ^ np.uint64(level)) | np.uint64(1)
    return (a + np.arange(probes, dtype=np.uint64)[:, None] * b) % np.uint64(bits)


def _pairs(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, 2)


Level = tuple[np.ndarray, int, int]


def _filter_of(keys: DataFrame, count: int, level: int, rate: float) -> Level:
    """A Bloom filter of ``count`` hashed keys.  Tasks set bits in words of 64; only words that are not zero reach the driver."""
    probes = max(1, round(-math.log2(rate)))
    bits = 64 * math.ceil(max(1.0, count) * 1.45 * probes / 64 + 1)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots(_pairs(batch.column(0)), level, bits, probes).ravel()
            yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)), pa.array((np.uint64(1) << (slots & np.uint64(63))).view(np.int64))], ["word", "bit"])

    words = keys.mapInArrow(set_bits, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bit")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bit"].to_numpy().view(np.uint64)
    return table, bits, probes


def _passes(pairs: np.ndarray, filter_: Level, level: int) -> np.ndarray:
    table, bits, probes = filter_
    slots = _slots(pairs, level, bits, probes)
    return ((table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1)).all(axis=0)


def _passing(hashes: Column, filter_: Level, level: int) -> Column:
    def passes(column: pa.Array) -> pa.Array:
        return pa.array(_passes(_pairs(column), filter_, level))

    return F.arrow_udf(passes, "boolean")(hashes)


def _in_levels(pairs: np.ndarray, levels: list[Level]) -> np.ndarray:
    """A key is listed if the first filter that it misses has an even number, or it passes all and their count is odd."""
    depth = np.zeros(len(pairs), np.int64)
    inside = np.ones(len(pairs), bool)
    for level, filter_ in enumerate(levels):
        inside &= _passes(pairs, filter_, level)
        depth += inside
    return depth % 2 == 1


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` are in ``listed`` (both have one column, ``key``).

    The first filter holds the listed keys.  The second holds the other keys
    of the universe that pass the first by mistake, the third the listed keys
    that pass the second, and so on until no mistake is left.  The first one's
    rate of mistakes is chosen so that the later ones stay smaller than it;
    their total size follows the list, not the universe.
    """
    shared_dir(listed.sparkSession)
    listed = listed.where("key is not null").distinct()
    others = universe.where("key is not null").distinct().join(listed, "key", "left_anti")
    inside, outside = (x.select(hash_of(F.col("key")).alias("h")).checkpoint() for x in (listed, others))
    count, rest = inside.count(), outside.count()
    levels: list[Level] = []
    while count:
        rate = 0.5 if levels else min(0.5, max(count / (1.5 * max(rest, 1)), 1e-9))
        level, made = len(levels), _filter_of(inside, count, len(levels), rate)
        levels.append(made)
        wrong = outside.where(_passing(F.col("h"), made, level)).checkpoint()
        inside, outside, count = wrong, inside, wrong.count()
    return levels


def first_listed(keys: Column, levels: list[Level], spark) -> Column:
    """Position (from 1) of the first of the keys that is listed; 0 if none is."""
    shared = spark.sparkContext.broadcast(levels)

    def first(column: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        hits = np.flatnonzero(_in_levels(_pairs(column.flatten()), shared.value))
        at = np.searchsorted(hits, ends[:-1])
        found = np.append(hits, np.iinfo(np.int64).max)[at]
        return pa.array(np.where(found < ends[1:], found - ends[:-1] + 1, 0).astype(np.int32))

    return F.arrow_udf(first, "int")(F.transform(keys, hash_of))


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked_sites: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL: id, host, path, rule and verdict.

    ``rules`` maps a domain with the start of a path (``example.org/en/``) to
    ``allow`` or ``block``; it fits the domain's hosts and subdomains, and the
    longest that fits decides.  Where none fits, hosts on or below
    ``blocked_sites`` (one column, ``site``) are blocked and others allowed.
    Null URLs and those without ``://`` have an empty host and path.
    """
    shared_dir(pages.sparkSession)
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    lengths = sorted({len(r) - r.index("/") for r in rules})
    keyed = parts.select("*", keys_of(F.col("host"), F.col("path"), lengths).alias("keys"), keys_of(F.col("host"), F.lit(""), [0]).alias("sites")).checkpoint()
    universe = keyed.select(F.explode("keys").alias("key"))
    spark = pages.sparkSession
    found = {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string")
        found[verdict] = first_listed(F.col("keys"), build_cascade(listed, universe), spark)
    sites = build_cascade(blocked_sites.select(F.col("site").alias("key")), keyed.select(F.explode("sites").alias("key")))
    judged = keyed.select("*", found["allow"].alias("allow"), found["block"].alias("block"), first_listed(F.col("sites"), sites, spark).alias("blocked"))
    ruled = (F.col("allow") > 0) | (F.col("block") > 0)
    allowed = (F.col("allow") > 0) & ((F.col("block") == 0) | (F.col("allow") < F.col("block")))
    at = F.when(allowed, F.col("allow")).otherwise(F.col("block"))
    return judged.select(
        F.col("id").alias(id_col), "host", "path",
        F.when(ruled, F.get("keys", at - 1)).alias("rule"),
        F.when(F.when(ruled, allowed).otherwise(F.col("blocked") == 0), "allow").otherwise("block").alias("verdict"),
    )

"""Pack documents into shards of near equal size, keeping equal texts together."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.session import shared_dir

ROW_BYTES = 16
EXACT_TO = 4096
PARTS = 64


def size_of(text: Column) -> Column:
    """Bytes that a document takes in a shard."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def group_of(text: Column) -> Column:
    """Key of all documents with the same text; null texts are one group."""
    return F.coalesce(F.md5(text.cast("binary")), F.lit("-"))


def size_class(size: Column) -> Column:
    """Sizes over ``EXACT_TO`` rounded up by less than 0.1 percent, which leaves under 1,024 classes to each doubling."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(size)) - 10))
    return F.when(size <= EXACT_TO, size).otherwise((F.ceil(size / step) * step).cast("long"))


def best_fit(classes: list[tuple[int, int]], capacity: int, most: int) -> list[tuple[int, int, int]] | None:
    """Best-fit-decreasing packing of (size, count), the largest size first.

    Returns (size, count, bin) in the order of placing, or None if ``most``
    bins do not hold them.  Bins are kept in order of free space, so the
    tightest one that fits is found by bisection; it then also takes the next
    groups of that size for as long as they fit.  A group over the capacity
    gets a bin of its own.
    """
    free: list[tuple[int, int]] = []
    bins, placed = 0, []
    for size, count in classes:
        while count:
            at = bisect_left(free, (size, -1))
            if at < len(free):
                room, to = free.pop(at)
            elif bins < most:
                room, to, bins = max(capacity, size), bins, bins + 1
            else:
                return None
            n = min(count, room // size)
            placed.append((size, n, to))
            insort(free, (room - n * size, to))
            count -= n
    return placed


def pack(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """The packing into at most ``shards`` bins with the smallest capacity found by bisection."""
    classes = sorted(classes, reverse=True)
    low, high = 0, sum(s * n for s, n in classes)
    best = best_fit(classes, max(high, 1), shards) or []
    while high - low > max(1, high >> 16):
        middle = (low + high) // 2
        if found := best_fit(classes, middle, shards):
            best, high = found, middle
        else:
            low = middle
    return best


def positions(rows: DataFrame, within: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group is dealt into ``PARTS`` parts by a hash, each numbered on its own
    and moved up by the counts of the parts before it; no task sorts a whole
    group.  ``rows`` is read twice and must be stored.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    keys = [*within, "_part"]
    before = F.sum("_n").over(Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    moved = dealt.groupBy(*keys).agg(F.count("*").alias("_n")).select(*keys, F.coalesce(before, F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(moved, keys).withColumn(name, F.col("_own") + F.col("_before")).drop("_part", "_own", "_before")


def shard_groups(sizes: DataFrame, shards: int) -> DataFrame:
    """The shard of each group of equal texts: (key, shard), from rows of (key, size).

    Only the number of groups of each size class reaches the driver: at most
    ``EXACT_TO`` classes and 1,024 more for each doubling of the size beyond.
    """
    spark = sizes.sparkSession
    groups = sizes.groupBy("key").agg(size_class(F.sum("size")).alias("size")).checkpoint()
    classes = [tuple(r) for r in groups.groupBy("size").count().collect()]
    ranges, placed = [], {}
    for size, n, shard in pack(classes, shards):
        start = placed.get(size, 0)
        ranges.append((size, start, start + n, shard))
        placed[size] = start + n
    plan = spark.createDataFrame(ranges, "size long, start long, stop long, shard int")
    ranked = positions(groups, ["size"], ["key"], "rank")
    return ranked.join(plan, (ranked["size"] == plan["size"]) & (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("stop"))).select("key", "shard")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row in one of ``shards`` shards: id, size, text_crc32, shard and slot.

    Shards have near equal bytes, unless one group of equal texts is larger
    than its share.  Slots number a shard's rows from 0.  Null texts count no
    bytes and have no checksum; rows with a null or repeated id each get a slot.
    """
    shared_dir(docs.sparkSession)
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), size_of(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), group_of(text).alias("key")).checkpoint()
    placed = rows.join(shard_groups(rows.select("key", "size"), shards), "key").drop("key").checkpoint()
    return positions(placed, ["shard"], ["id", "text_crc32"], "slot").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long"))

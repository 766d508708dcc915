"""Groups of documents that share most of their word sequences, found by an exact join.

Each document is the set of its word shingles.  Sets of similar size fall into
one band, and a band divides all shingles into parts by their hash.  Sets similar
enough differ in fewer places than there are parts, so they agree in at least one
whole part: that part's content is the tile where they meet.  A passage that many
documents share seldom fills a whole part, so it does not bring them together.
Within a tile, 256-bit signatures bound the overlap of two sets from above, and
only pairs within that bound have their sorted shingles compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.components import components
from touchline.llm.texts import Texts, mix, owner, slices
from touchline.session import run_dir

SHINGLE_WORDS = 4
MIN_PERCENT = 85
# Parts with fewer shingles say little and bring a set into a tile only where it has many of them.
FULL = 2
BITS = 256
# Tiles that a set remembers to tell whom it has met before.
EARLIER = 8
# Bits of one page of Spark's bitmap functions, and the largest bitmap of keys as a power of two (16 MB).
PAGE_BITS = 1 << 15
MOST_MARKS = 27

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_TURNS = np.random.default_rng(23).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size of each band, its number of parts, and how many of these may be left out.

    Two sets with the similarity lie in one band or in neighbouring ones.  The
    larger band's sets differ from their partners in at most ``most`` places.
    """
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    low = np.array(edges, np.int64)
    most = 2 * (low[1:] - 1) * (100 - percent) // (100 + percent)
    spare = np.where(most > 0, 1 + most // 4, 0)
    return low[:-1], most + 1 + spare, spare


def shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's different shingles as sorted hashes, one text after the other, and each text's first one.

    A text with fewer words is one shingle.
    """
    folded = Texts(_FOLD[texts.data], texts.bounds)
    start, end, first = folded.words()
    word, doc = np.append(folded.hashes(start, end), np.zeros(words, np.uint64)), owner(first)
    at, last = np.arange(len(doc)), first[1:][doc]
    at = at[(at + words <= last) | (at == first[:-1][doc])]
    total = np.zeros(len(at), np.uint64)
    for k in range(words):
        total += np.where(at + k < last[at], word[at + k], np.uint64(0)) * _TURNS[k % len(_TURNS)] ** np.uint64(1 + k // len(_TURNS))
    found, doc = mix(total).view(np.int64), doc[at]
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _sums(slot: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Wrapping sums of 64-bit values by slot."""
    out = np.zeros(n, np.uint64)
    np.add.at(out, slot, values)
    return out


def keys_of(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's whole set."""
    return mix(_sums(owner(first), mix(found.view(np.uint64) + _TURNS[40]), len(first) - 1) + np.diff(first).astype(np.uint64)).view(np.int64)


def signatures(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bit k of a set's signature says whether an odd number of its shingles hash to k."""
    n = len(first) - 1
    odd = np.bincount(owner(first) * BITS + (found & (BITS - 1)), minlength=n * BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(n, BITS // 64)


def tiles(found: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The tiles of every set, and the set each belongs to: those of its own band and of the next one."""
    low, parts, spare = bands(percent)
    filled = np.flatnonzero(np.diff(first))
    doc, values = np.searchsorted(filled, owner(first)), found.view(np.uint64)
    own = np.searchsorted(low, np.diff(first)[filled], "right") - 1
    out = []
    for band in (own, own + 1):
        at = np.cumsum(np.append(0, parts[band]))
        place = (mix(values * _TURNS[41]) >> np.uint64(20)).astype(np.int64) % parts[band][doc]
        slot = at[doc] + place
        set_ = np.repeat(np.arange(len(filled)), parts[band])
        part = np.arange(at[-1]) - at[set_]
        light = np.bincount(slot, minlength=at[-1]) < FULL
        many = np.bincount(set_[light], minlength=len(filled)) > spare[band]
        content = _sums(slot, mix(values + _TURNS[42]), at[-1])
        name = mix(content + mix((band[set_] << 32 | part).astype(np.uint64) * _TURNS[43]))
        keep = ~light | many[set_]
        out.append((name[keep].view(np.int64), filled[set_[keep]]))
    names, sets = (np.concatenate(side) for side in zip(*out))
    order = np.argsort(sets, kind="stable")
    return names[order], sets[order]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _described(words: int, percent: int, id_col: str):
    """Each row's set: key, size, signature and tiles.  A task names the tiles of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                found, first = shingles(texts, words)
                keys, bits = keys_of(found, first), signatures(found, first)
                names, sets = tiles(found, first, percent)
                new = np.zeros(len(texts), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= ~np.isin(keys, seen)
                seen = np.concatenate([seen, keys[new]])
                names, sets = names[new[sets]], sets[new[sets]]
                size = np.diff(first)
                columns = [batch.column(0).slice(row, len(texts)), pa.array(keys, mask=size == 0), pa.array(size), *map(pa.array, bits.T.copy())]
                yield pa.RecordBatch.from_arrays([*columns, _lists(names, np.searchsorted(sets, np.arange(len(texts) + 1)))], [id_col, "key", "n_shingles", "s0", "s1", "s2", "s3", "tiles"])

    return run


def marks(keys: DataFrame) -> np.ndarray:
    """A bitmap with the place of every key marked: 16 bits a key or more, but never over 16 MB."""
    bits = 1 << min(max((16 * keys.count()).bit_length(), PAGE_BITS.bit_length() - 1), MOST_MARKS)
    place = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    pages = keys.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    out = np.zeros((bits // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, found in pages.collect():
        out[page - 1] = np.frombuffer(found, np.uint8)
    return out.ravel()


def marked(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each key's place is marked: true for every key of the bitmap, and for few others while it has room."""
    place = keys & (len(known) * 8 - 1)
    return (known[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _contents(words: int, known: np.ndarray):
    """Key and sorted shingles of each row's set, without most rows whose key is not ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                found, first = shingles(texts, words)
                keys = keys_of(found, first)
                rows = pa.RecordBatch.from_arrays([pa.array(keys), _lists(found, first)], ["key", "shingles"])
                yield rows.filter(pa.array(marked(keys, known)))

    return run


def shared(a: Column, b: Column) -> Column:
    """The number of values that two sorted arrays share."""

    def count(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), np.int64)
        for k, (x, y) in enumerate(zip(a, b)):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            out[k] = (x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum()
        return pa.array(out)

    return F.arrow_udf(count, "long")(a, b)


def similar(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose sets have the similarity."""
    one = contents.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    other = contents.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), shared(F.col("x"), F.col("y")).alias("same"))
    return both.where(F.col("same") * 100 >= (F.col("n") + F.col("m") - F.col("same")) * percent).select("a", "b")


def with_earlier(met: DataFrame) -> DataFrame:
    """Add to each row (tile, key) the tiles just before it among those of its set."""
    window = Window.partitionBy("key").orderBy("tile").rowsBetween(-EARLIER, -1)
    return met.withColumn("earlier", F.collect_list("tile").over(window))


def close_pairs(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of keys that share a tile, have different roots, and may have the similarity by size and signature.

    Sets that are much alike share most of their tiles.  A tile leaves out the pairs that also
    met in one of the ``earlier`` tiles of both, so most pairs come once, and none is lost.
    """
    a, b = met.alias("a"), met.alias("b")
    size = F.col("a.n_shingles") + F.col("b.n_shingles")
    differ = sum((F.bit_count(F.col(f"a.s{k}").bitwiseXOR(F.col(f"b.s{k}"))) for k in range(BITS // 64)), F.lit(0))
    close = F.greatest(differ, F.abs(F.col("a.n_shingles") - F.col("b.n_shingles"))) * (100 + percent) <= size * (100 - percent)
    apart = (F.col("a.tile") == F.col("b.tile")) & (F.col("a.key") < F.col("b.key")) & (F.col("a.root") != F.col("b.root"))
    return a.join(b, apart & close & ~F.arrays_overlap("a.earlier", "b.earlier")).select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, directly or through others.

    Returns per row: id, n_shingles and component_id, the smallest id of its
    group.  Upper and lower case A-Z are the same.  Texts without a word, null
    ones included, have no shingles and stand alone.  Repeated rows each stay;
    rows with a null id take part, and their group is null only if no member has one.

    Equal sets are one.  Each tile has a hub, its set that meets most others, and each
    set is first compared with the hub it meets most often; this joins the large groups.
    Only sets of a tile that are still in different groups are then compared with each other.
    """
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "jaccard")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, key long, n_shingles long, s0 long, s1 long, s2 long, s3 long, tiles array<long>"
    sets = written(docs.select(id_col, text_col).mapInArrow(_described(words, percent, id_col), schema), "sets")

    # Only tiles with different sets matter.
    within = Window.partitionBy("tile")
    met = sets.where("key is not null").select("key", F.explode("tiles").alias("tile")).repartition("tile").distinct()
    met = met.withColumn("n", F.count("*").over(within))
    members = written(met.where("n > 1"), "members")
    keys = written(members.select("key").distinct(), "keys")
    # The bitmap spares most sets without company the shuffle; the join then decides exactly.
    all_sets = docs.select(text_col).mapInArrow(_contents(words, marks(keys)), "key long, shingles array<long>")
    contents = written(all_sets.join(keys, "key", "left_semi").dropDuplicates(["key"]), "contents")

    # The set that shares its tiles with most others is the likeliest to be what they are copies of.
    central = members.join(members.groupBy("key").agg(F.sum("n").alias("met")), "key")
    hubs = central.groupBy("tile").agg(F.max_by("key", F.struct("met", "key")).alias("hub"))
    nearest = members.join(hubs, "tile").where("key != hub").groupBy("key", "hub").count().groupBy("key").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
    links = written(similar(nearest.select(F.col("key").alias("a"), F.col("hub").alias("b")), contents, percent), "links-0")
    roots = components(links)

    # What is left are sets of one tile in different groups.
    signed = sets.join(keys, "key", "left_semi").select("key", "n_shingles", "s0", "s1", "s2", "s3").dropDuplicates(["key"])
    placed = signed.join(roots, signed["key"] == roots["node"], "left").select(*signed.columns, F.coalesce("root", "key").alias("root"))
    rest = members.select("tile", "key").join(placed, "key")
    rest = rest.withColumns({"least": F.min("root").over(within), "last": F.max("root").over(within)})
    rest = written(with_earlier(rest.where("least != last").drop("least", "last")), "rest")
    pairs = close_pairs(rest, percent).distinct()
    links = written(similar(pairs, contents, percent), "links-1").union(links)

    roots = components(links).withColumnRenamed("node", "key")
    least = sets.where("key is not null").groupBy("key").agg(F.min(id_col).alias("least"))
    grouped = least.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("key", "component_id")
    alone = F.when(F.col("key").isNull(), F.col(id_col)).otherwise(F.col("component_id"))
    return sets.select(id_col, "key", "n_shingles").join(named, "key", "left").select(id_col, "n_shingles", alone.alias("component_id"))

"""Near-duplicate groups of documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.components import components
from touchline.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLOCK = 1 << 16


def fingerprint_of(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit value.

    A bit is set if it is set in over half of the hashes of the text's word
    shingles, repeats included.  A text with fewer words is one shingle.
    """
    w = text.translate(_LOWER).split()
    if not w:
        return 0
    n = max(1, len(w) - words + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, _BLOCK):
        part = w[k : k + _BLOCK + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column (long); null and empty texts give 0."""

    def all_of(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of((t.as_py() or "").encode(), words) for t in column], pa.int64())

    return F.arrow_udf(all_of, "long")(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: range, least: int, most: int) -> list[int]:
    """Masks with ``least`` to ``most`` of the given bits set."""
    return [_signed(sum(1 << b for b in c)) for k in range(least, most + 1) for c in combinations(bits, k)]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits``, directly or by a chain of such links.

    Two fingerprints that close have a value between them, within half the
    distance of either.  Each therefore emits all values in a ball around it,
    and fingerprints meet where a value is shared.  Whoever shares a value
    with a fingerprint in the ball's inner half is within ``max_bits`` of it for
    certain, so all link to one such fingerprint: a group of any size costs one
    link per member, never one per pair.

    Two reductions lose nothing.  With an odd ``max_bits``, most of the bits
    that differ lie in one half of the fingerprint, so the outermost changes
    stay within a half.  And only fingerprints emit that can have a partner:
    one half of the pair must agree up to ``max_bits // 2`` bits, which is
    counted first.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    low, high = range(32), range(32, 64)
    # Few small rows turn into many here, so they are spread over all tasks first.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.select("fingerprint").distinct().repartition(parts)
    inner_low, inner_high = _flips(low, 0, near), _flips(high, 0, near)
    half = lambda side, mask: F.struct(F.lit(side).alias("side"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
    homes = prints.select("fingerprint", F.explode(F.array(half(0, (1 << 32) - 1), half(1, _signed(((1 << 32) - 1) << 32)))).alias("h")).select("fingerprint", "h.*")
    visits = homes.select("side", "value", F.explode(F.when(F.col("side") == 0, F.lit(inner_low)).otherwise(F.lit(inner_high))).alias("flip"))
    met = (
        visits.select("side", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).cast("int").alias("home"))
        .groupBy("side", "value").agg(F.count("*").alias("n"), F.max("home").alias("home")).where("n > 1 and home = 1")
    )
    able = homes.join(met, ["side", "value"], "left_semi").select("fingerprint").distinct().repartition(parts)
    if max_bits % 2:
        outer = _flips(range(64), 0, near) + _flips(low, far, far) + _flips(high, far, far)
    else:
        outer = _flips(range(64), 0, far)
    ball = able.select("fingerprint", F.explode(F.lit(outer)).alias("flip")).select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), "flip")
    print_ = F.col("value").bitwiseXOR(F.col("flip"))
    hub = F.min(F.when(F.bit_count("flip") <= near, print_)).over(Window.partitionBy("value"))
    return ball.select(print_.alias("a"), hub.alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents by fingerprints that differ in at most ``max_bits`` bits, directly or through others.

    Returns per row: id, fingerprint (16 hex digits) and component_id, the
    smallest id of its group.  Repeated rows each stay; rows with a null id
    take part, and their group is null only if no member has an id.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fingerprint")).checkpoint()
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = components(close_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

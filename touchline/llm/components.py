"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import shared_dir


def _smallest(links: DataFrame) -> DataFrame:
    """Each node a with the smallest node it is linked to, itself included."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node of its component: (node, root).

    Every round links each node's larger neighbours, then its smaller ones, to
    its smallest neighbour.  Components become stars in a number of rounds
    that grows with the logarithm of their diameter.  No round has more links than
    the one before, and each is written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = _smallest(larger)
        smaller = larger.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.union(low.select("a", F.col("m").alias("b"))).where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = now

"""From raw documents to shards for training: filter, deduplicate, decontaminate, mix and pack.

Every stage takes the documents that the stage before kept and is written to
the shared checkpoint folder before the next one starts, so a lost executor
never sets the run back by more than one stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontaminate, mixing, quality, sharding, simhash
from touchline.llm.queries import MIX_EXPONENTS, SHARDS
from touchline.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; documents without a word go too.

    The classifier learns from the labelled documents that reach this stage.
    """
    score = quality.quality_scorer(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score(F.col("text")) >= quality.KEEP_FROM)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Repeated rows are one document.  Where no document of a group has an id,
    each different text of it stays, as there is nothing to choose by.
    """
    grouped = simhash.near_duplicates(docs)
    kept = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    stay = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    return stay.withColumn("_text_key", sharding.group_of(F.col("text"))).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, edited or not; null texts stay."""
    held = decontaminate.contaminated(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(~held(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to the wanted mix of sources, languages and topics.

    Texts without a word, null ones included, leave; repeated rows stay or leave together.
    """
    described = mixing.describe(docs, "doc_id", "text", "source", "lang")
    chance = mixing.inclusion_of(described, MIX_EXPONENTS)
    text = F.col("d.text")
    own = {"source": F.col("d.source"), "lang": F.col("d.lang"), "topic": mixing.topic_of(text)}
    same = reduce(lambda a, b: a & b, (own[t].eqNullSafe(F.col(f"c._{t}")) for t in own))
    drawn = mixing.draw_of(F.col("d.doc_id"), text) < F.col("c._probability")
    return docs.alias("d").join(chance.alias("c"), same).where(drawn & text.rlike(r"\S")).select("d.*")


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document; equal texts share one, and shards have near equal bytes.

    Null texts count as empty ones, repeated rows each stay, and a column
    ``shard`` that the documents already have is replaced.
    """
    text = F.col("text")
    sizes = docs.select(sharding.group_of(text).alias("key"), sharding.size_of(text).alias("size"))
    placed = sharding.shard_groups(sizes, SHARDS)
    return docs.drop("shard").alias("d").join(placed.alias("p"), sharding.group_of(F.col("d.text")) == F.col("p.key")).select("d.*", "p.shard")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs

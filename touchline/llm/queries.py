"""The corpus jobs with their production settings, each over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import alignment, decontaminate, jaccard, language, licences, mixing, quality, repeats, rules, search, sharding, simhash, urlfilter

SHARDS = 40

# Sources are evened out most, languages a little; topics keep their share.
MIX_EXPONENTS = {"source": 0.7, "lang": 0.9, "topic": 1.0}

# The longest rule that fits a URL decides; hosts of the blocked sites are out where none does.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BLOCKED_SITES = [
    f"{name}.example.{top}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org")
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or edited."""
    return decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sample of documents with the wanted mix of sources, languages and topics."""
    return mixing.mix_documents(_table(spark, folder, "documents"), MIX_EXPONENTS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with near equal bytes in each shard."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it is worth keeping."""
    return rules.apply_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    sites = spark.createDataFrame([(s,) for s in BLOCKED_SITES], "site string")
    return urlfilter.judge_urls(_table(spark, folder, "pages"), URL_RULES, sites)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language that every document is written in."""
    return language.identify_language(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every document.

    A source is a directory with one folder for each language.  A document that
    opens with a licence statement serves as its folder's licence file.
    """
    docs = _table(spark, folder, "documents")
    opens = F.coalesce(F.col("text").rlike(r"(?i)^[^\n.]*licen[cs]e"), F.lit(False))
    name = F.concat(F.when(opens, "LICENSE-").otherwise(""), F.col("doc_id").cast("string"))
    files = docs.select("doc_id", F.concat_ws("/", "source", "lang", name).alias("path"), "text")
    return licences.scan_licences(files)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that occur earlier."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the groups they form."""
    names = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_texts(_table(spark, folder, "documents"), f"{names}/byte_bpe_50k.json", f"{names}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents that share most of their word sequences."""
    return jaccard.similar_documents(_table(spark, folder, "documents"))

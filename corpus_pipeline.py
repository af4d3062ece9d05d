"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on: low-quality
texts leave, one text of each group of near copies stays, texts that hold benchmark items
leave, secrets are blanked out, and sources are mixed to their target shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, mixing, ngram_join, quality, secrets
from shelfwise.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text more likely resembles the good labelled examples than the bad."""
    model = quality.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score_quality(docs, model).where("score >= 0.5").drop("score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    kept = stage(ngram_join.shingle_join(docs).where("doc_id != component_id").select("doc_id"), "copies")
    return docs.join(kept, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` to match."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_shares(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", blank_out_secrets),
    ("source mixing", mix_to_target_shares),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents of ``root`` after all stages, each written before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return docs

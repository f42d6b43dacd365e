"""From a raw corpus to training shards, in five stages.

``STAGES`` lists the stages in order.  Each takes the session, the documents
its predecessor kept and the folder of input tables, and returns documents with
the same columns; the last one adds each document's shard and slot.  ``run``
applies them to the ``documents`` table and writes every stage's result, so
that the next one reads a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polylabel.llm import decontamination, mixing, quality_rules, sharding, simhash
from polylabel.llm.tables import keep_large, read_table

SHARDS = 40


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontamination.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gives its share of words."""
    return mixing.mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard and its slot in that shard."""
    return sharding.place(docs, sharding.plan_tree(SHARDS))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep_large(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

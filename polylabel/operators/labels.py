"""Label encoding against a vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_labels(pairs: DataFrame, vocabulary: DataFrame, label: str = "label") -> DataFrame:
    """``entity_id, label_idx, label``: one row per distinct entity and known label.

    Matching is exact; pairs outside the vocabulary are dropped, so an entity
    whose labels are all unknown disappears.  The vocabulary is a small,
    checked table and is broadcast.
    """
    return (
        pairs.select("entity_id", F.col(label).alias("label"))
        .join(F.broadcast(vocabulary.select("label_idx", "label")), "label")
        .select("entity_id", F.col("label_idx").cast("bigint"), "label")
        .dropDuplicates(["entity_id", "label_idx"])
    )


def label_sets(encoded: DataFrame) -> DataFrame:
    """``entity_id, labels``: the sorted array of an entity's label indexes."""
    return encoded.groupBy("entity_id").agg(F.array_sort(F.collect_set("label_idx")).alias("labels"))


def multi_hot(encoded: DataFrame, label_ids: list[int]) -> DataFrame:
    """``entity_id, label_vector, n_labels``: 0/1 doubles in vocabulary order."""
    ids = F.array(*[F.lit(i).cast("bigint") for i in label_ids])
    sets = label_sets(encoded)
    return sets.select(
        "entity_id",
        F.transform(ids, lambda i: F.when(F.array_contains("labels", i), 1.0).otherwise(0.0)).alias("label_vector"),
        F.size("labels").cast("bigint").alias("n_labels"),
    )


def label_distribution(pairs: DataFrame, vocabulary: DataFrame, label: str = "label") -> DataFrame:
    """Per label string as written: distinct entities, pairs, and whether the
    label is in the vocabulary."""
    vocab = F.broadcast(vocabulary.select(F.col("label").alias("_v")).distinct())
    counts = pairs.groupBy(F.col(label).alias("label")).agg(
        F.countDistinct("entity_id").alias("n_entities"), F.count(F.lit(1)).alias("n_pairs")
    )
    return counts.join(vocab, counts["label"] == vocab["_v"], "left").select(
        "label", "n_entities", "n_pairs", F.col("_v").isNotNull().alias("in_vocabulary")
    )

"""Sizing estimates: distinct counts and frequent terms.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so an estimate is within 5% of the truth with
overwhelming probability; groups whose estimate is small are recounted
exactly, which is cheap because they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polylabel.functions.expressions import DEFAULT_NUM_BUCKETS, term_bucket

# HyperLogLog++ relative standard deviation.
DEFAULT_RSD = 0.01
# Groups estimated below this are recounted exactly.
EXACT_BELOW = 1000


def distinct_per_group(rows: DataFrame, groups: list[str], rsd: float = DEFAULT_RSD,
                       exact_below: int = EXACT_BELOW) -> DataFrame:
    """``grp, est_distinct``: estimated distinct ``entity_id`` per ``grp``.

    ``groups`` lists every group that must appear (with 0 when empty).  The
    estimate is replaced by the exact count where it is below
    ``exact_below``.
    """
    est = rows.groupBy("grp").agg(F.approx_count_distinct("entity_id", rsd).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select("grp")
    exact = (
        rows.join(F.broadcast(small), "grp", "left_semi")
        .groupBy("grp")
        .agg(F.countDistinct("entity_id").alias("_exact"))
    )
    names = rows.sparkSession.createDataFrame([(g,) for g in groups], "grp string")
    return names.join(est, "grp", "left").join(exact, "grp", "left").select(
        "grp", F.coalesce("_exact", "_est", F.lit(0)).cast("bigint").alias("est_distinct")
    )


def frequent_tags(pairs: DataFrame, tag: str = "tag", share: float = 1.0 / 1000) -> DataFrame:
    """``tag, est_count`` for tags holding at least ``share`` of all pairs.

    Counts come from a partially aggregated ``groupBy``: each task combines
    its own pairs before the shuffle, so the shuffle carries one row per
    (task, distinct tag).  The counts are exact, which meets any error bound.
    """
    counts = pairs.groupBy(tag).agg(F.count(F.lit(1)).alias("est_count"))
    m = pairs.count()
    return counts.filter(F.col("est_count") >= F.lit(m * share)).select(F.col(tag).alias("tag"), "est_count")


def token_statistics(tokens: DataFrame, rsd: float = DEFAULT_RSD, num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """One row: exact token count and estimated distinct tokens and buckets."""
    return tokens.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tokens"),
        F.approx_count_distinct("token", rsd).cast("bigint").alias("est_distinct_tokens"),
        F.approx_count_distinct(term_bucket(F.col("token"), num_buckets), rsd).cast("bigint").alias("est_distinct_buckets"),
    )

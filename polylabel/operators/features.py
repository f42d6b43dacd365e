"""Feature builders: tokens, hashed term frequencies, IDF, TF-IDF and tag features.

Features are long tables ``entity_id, bucket, value`` (plus ``view`` when
several views are stacked), so a bucket is a join key rather than a vector
slot and nothing holds a dense 2^20 vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polylabel.functions.expressions import DEFAULT_NUM_BUCKETS, term_bucket, tokenize
from polylabel.functions.term_hashes import count_buckets, merge_entities, weigh_buckets


def tokenize_entities(records: DataFrame) -> DataFrame:
    """One row per distinct entity: the concatenation of its records' tokens in
    ``(file, line_no)`` order, and ``n_tokens``.

    This is a presentation of the token bags; the feature pipeline counts
    tokens per record and never materialises one array per entity.
    """
    per_record = records.select(
        "entity_id", F.struct("file", "line_no", tokenize(F.col("text")).alias("tokens")).alias("r")
    )
    grouped = per_record.groupBy("entity_id").agg(F.array_sort(F.collect_list("r")).alias("rs"))
    tokens = F.flatten(F.transform("rs", lambda r: r["tokens"]))
    return grouped.select("entity_id", tokens.alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("bigint")
    )


def record_tokens(records: DataFrame, text: str = "text") -> DataFrame:
    """``entity_id, token`` rows, one per token occurrence, straight from records."""
    return records.select("entity_id", F.explode(tokenize(F.col(text))).alias("token"))


def _hashed_counts(terms: DataFrame, num_buckets: int, words: bool, value: str) -> DataFrame:
    """``entity_id, bucket, <value>``: how many of an entity's terms fall in each bucket; colliding terms add up.

    Terms are hashed where their rows are, so only numbers are exchanged, once.
    The sum is partial first, which keeps a hot entity from landing in one task.
    """
    hashed = terms.mapInArrow(count_buckets(num_buckets, words), f"entity_id {dict(terms.dtypes)['entity_id']}, bucket int, n bigint")
    return hashed.groupBy("entity_id", "bucket").agg(F.sum("n").cast("double").alias(value))


def _spoken(records: DataFrame) -> DataFrame:
    # Trailing spaces end no token, and a text of spaces alone has none (as in tokenize).
    return records.select("entity_id", F.rtrim("text").alias("text")).filter(F.col("text") != "")


def hash_plot_terms(records: DataFrame, num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """Term frequencies of plot tokens per entity and bucket."""
    return _hashed_counts(_spoken(records), num_buckets, True, "tf")


def pack_plot_terms(records: DataFrame, num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """``hash_plot_terms`` with one row per entity: ``entity_id, buckets, values``, in the order of the buckets.

    An entity's id is exchanged once with all its counts, not with each of them.
    """
    texts = _spoken(records)
    schema = f"entity_id {dict(texts.dtypes)['entity_id']}, buckets array<int>, values array<double>"
    hashed = texts.mapInArrow(count_buckets(num_buckets, True, pack=True), schema)
    return hashed.repartition("entity_id").sortWithinPartitions("entity_id").mapInArrow(merge_entities(num_buckets), schema)


def pack_tfidf(terms: DataFrame, n_documents: int, num_buckets: int = DEFAULT_NUM_BUCKETS, min_df: int = 0) -> DataFrame:
    """``fit_idf`` and ``tfidf`` on the rows of ``pack_plot_terms``, which stay where they are.

    Every worker gets the IDF of all buckets, a number set by the hashing dimension.
    """
    idf = fit_idf(terms.select(F.explode("buckets").alias("bucket")), n_documents).filter(
        F.col("df") >= min_df).select("bucket", "idf").toArrow()
    weights = np.zeros(num_buckets)
    weights[idf["bucket"].to_numpy()] = idf["idf"].to_numpy()
    return terms.mapInArrow(weigh_buckets(terms.sparkSession.sparkContext.broadcast(weights)), terms.schema)


def fit_idf(tf: DataFrame, n_documents: int) -> DataFrame:
    """``bucket, df, idf`` with ``idf = ln((D + 1) / (df + 1))``.

    ``D`` (``n_documents``) counts every document, including those with no
    tokens, so it is passed in rather than derived from ``tf``.
    """
    d = float(n_documents)
    return (
        tf.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
        .select("bucket", "df", F.log((F.lit(d) + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    )


def tfidf(tf: DataFrame, idf: DataFrame, min_df: int | None = None) -> DataFrame:
    """``entity_id, bucket, value = tf * idf``, no normalisation.

    With ``min_df``, buckets found in fewer than ``min_df`` documents weigh 0.
    The IDF table has at most one row per bucket, a bound set by the hashing
    dimension, so it is broadcast.
    """
    weight = F.col("idf") if min_df is None else F.when(F.col("df") >= min_df, F.col("idf")).otherwise(0.0)
    return tf.join(F.broadcast(idf), "bucket").select("entity_id", "bucket", (F.col("tf") * weight).alias("value"))


def hash_tags(pairs: DataFrame, tag: str = "tag", num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """``entity_id, bucket, value``: each whole tag is one term; repeats and
    collisions add up; no IDF."""
    return _hashed_counts(pairs.select("entity_id", tag), num_buckets, False, "value")


def binary_tags(features: DataFrame) -> DataFrame:
    """Presence flags in place of counts: value 1.0 for every present bucket."""
    return features.select(*[c for c in features.columns if c != "value"], F.lit(1.0).alias("value"))


def collect_bags(pairs: DataFrame, tag: str = "tag") -> DataFrame:
    """One row per entity with all its tags sorted by code point, repeats kept.

    Partial aggregation builds per-partition lists before the shuffle, so a
    hot entity's pairs arrive as a few pre-built lists rather than as rows.
    """
    return (
        pairs.groupBy("entity_id")
        .agg(F.sort_array(F.collect_list(tag)).alias("tags"))
        .withColumn("n_tags", F.size("tags").cast("bigint"))
    )


def top_terms(
    weights: DataFrame, tokens: DataFrame, k: int = 20, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Per label, the ``k`` buckets with the largest positive weight (ties to the
    smaller bucket), with the distinct tokens that hash to each.

    ``weights``: ``label, bucket, weight``; ``tokens``: ``token`` rows.
    """
    rank = Window.partitionBy("label").orderBy(F.col("weight").desc(), F.col("bucket").asc())
    best = (
        weights.filter(F.col("weight") > 0)
        .withColumn("rank", F.row_number().over(rank))
        .filter(F.col("rank") <= k)
    )
    distinct_tokens = tokens.select("token").distinct()
    terms = (
        distinct_tokens.select("token", term_bucket(F.col("token"), num_buckets).alias("bucket"))
        .join(best.select("bucket").distinct(), "bucket", "left_semi")
        .groupBy("bucket")
        .agg(F.array_sort(F.collect_list("token")).alias("terms"))
    )
    return best.join(terms, "bucket", "left").select(
        "label",
        F.col("rank").cast("int"),
        "bucket",
        "weight",
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
    )

"""Choosing documents that resemble a target by importance resampling.

Two generative models over hashed words and word pairs are estimated, one of
the target texts and one of the raw corpus.  A document's weight is the ratio
of its probabilities under the two.  Adding Gumbel noise to the logarithms and
taking the top k draws k documents without replacement by these weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.llm.tables import keep_small, read_table
from polylabel.llm.word_hashes import mixed, word_hashes
from polylabel.operators.common import global_positions

BUCKETS = 1 << 15
MAX_TARGETS = 20_000  # labelled documents that describe the target


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and pairs of neighbours, and the text each belongs to."""
    words, begins = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[owner[:-1] == owner[1:]]
    buckets = np.concatenate([words, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[:-1][owner[:-1] == owner[1:]]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        buckets, owner = features(batch["text"].to_pylist())
        raw += np.bincount(buckets, minlength=BUCKETS)
        is_target = batch["is_target"].to_numpy(zero_copy_only=False).astype(bool)
        target += np.bincount(buckets[is_target[owner]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)],
                                     ["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """Per bucket, the logarithm of its probability in target texts over that in all documents.

    ``targets`` lists the ``doc_id`` of at most ``MAX_TARGETS`` documents.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(targets.select("doc_id", F.lit(True).alias("is_target"))), "doc_id", "left")
    counted = (marked.select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
               .mapInArrow(_count, "bucket bigint, raw bigint, target bigint")
               .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())  # BUCKETS rows at most
    counts = np.zeros((BUCKETS, 2))
    for bucket, raw, target in counted:
        counts[bucket] = raw, target
    raw, target = ((c + 1) / (c.sum() + BUCKETS) for c in counts.T)
    return np.log(target / raw)


def resample(docs: DataFrame, targets: DataFrame, share: float) -> DataFrame:
    """``doc_id, log_weight, draw, kept``; ``kept`` marks the share of documents with the largest draws.

    Null texts and texts without words weigh 1; long texts count whole.  Repeated
    rows have equal draws; if the last place falls among them, only some are kept.
    Further columns of any name are ignored, and an empty table gives an empty result.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, targets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, owner = features(batch["text"].to_pylist())
            weights = np.bincount(owner, ratios.value[buckets], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("gumbel")), 11) + 0.5) / F.lit(float(1 << 53))
    drawn = keep_small(docs.select("doc_id", "text").mapInArrow(weigh, "doc_id bigint, log_weight double")
                       .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    k = round(share * drawn.count())
    ranked = global_positions(drawn.withColumn("_order", -F.col("draw")), "_order", "_rank")
    return ranked.select("doc_id", "log_weight", "draw", (F.col("_rank") <= k).alias("kept"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents that resemble those labelled good, as large a share as the labels call good."""
    labels = read_table(spark, tables_dir, "labels").filter("quality IS NOT NULL AND doc_id IS NOT NULL")
    n, good = labels.agg(F.count(F.lit(1)), F.sum("quality")).first()
    part = int(min(1.0, MAX_TARGETS / max(1, good or 0)) * (1 << 20))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("target")), F.lit(1 << 20)) < part
    targets = labels.filter("quality = 1").filter(drawn).select("doc_id").distinct()
    return resample(read_table(spark, tables_dir, "documents"), targets, (good or 0) / n if n else 1.0)

"""Predicting labels for titles while their entries arrive, with saved models.

A view's margin is a sum over the title's entries, so the stream keeps one row
of running sums per title and never the entries themselves.  Entries may arrive
in any order and spread over any number of batches.  Every batch writes the
predictions that it changed to a folder named after its batch id; a batch that
is replayed after a stop rewrites that folder, and the sums lie in the stream's
own checkpoint, so no entry is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polylabel.functions.expressions import term_bucket, tokenize
from polylabel.operators import dataset, svm
from polylabel.operators.common import reliable_checkpoint, union_all, vocabulary_labels
from polylabel.plans.classify import DEFAULT_ITERATIONS, GenreData, train_on_labelled

RECORD_SCHEMA = "file string, line_no bigint, entity_id string, text string"
TAG_SCHEMA = "file string, line_no bigint, entity_id string, tag string"
PREDICTION_SCHEMA = "entity_id string, labels array<string>, scores array<double>"


def save_models(data: GenreData, model_dir: str, views=dataset.ALL_VIEWS, iterations: int = DEFAULT_ITERATIONS) -> None:
    """Train on every labelled title and save weights, IDF weights, the vocabulary and the labelled titles."""
    train_on_labelled(data, views, iterations).write.parquet(f"{model_dir}/weights")
    data.plot_idf.write.parquet(f"{model_dir}/idf")
    data.vocab.write.parquet(f"{model_dir}/vocabulary")
    data.label_sets.select("entity_id").write.parquet(f"{model_dir}/labelled")
    data.spark.createDataFrame([(v, data.num_buckets) for v in dataset.check_views(views)],
                               "view string, num_buckets int").write.parquet(f"{model_dir}/views")


def _entry_weights(spark: SparkSession, model_dir: str) -> DataFrame:
    """What one occurrence of a term adds to each margin: its weight, times its IDF weight in plots."""
    weights = spark.read.parquet(f"{model_dir}/weights")
    idf = spark.read.parquet(f"{model_dir}/idf").select(F.lit("plot").alias("view"), "bucket", "idf")
    names = [c for c in weights.columns if c.startswith("w_")]
    factor = F.when(F.col("view") == "plot", F.coalesce("idf", F.lit(0.0))).otherwise(1.0)
    return reliable_checkpoint(weights.join(idf, ["view", "bucket"], "left").select(
        "view", "bucket", *[(F.col(c) * factor).alias(c) for c in names]))


def entry_terms(entries: dict[str, DataFrame], num_buckets: int) -> DataFrame:
    """``view, entity_id, bucket``: a row per term occurrence; an entry without terms has one without a bucket.

    ``entries`` has plot records ``entity_id, text`` and, for the other views, pairs ``entity_id, tag``.
    """
    return union_all([
        found.select(F.lit(view).alias("view"), "entity_id",
                     F.explode_outer(tokenize(F.col("text"))).alias("term") if view == "plot" else F.col("tag").alias("term"))
        for view, found in entries.items()
    ]).select("view", "entity_id", term_bucket("term", num_buckets).alias("bucket"))


def running_predictions(terms: DataFrame, weights: DataFrame, views: list[str], labels: list[str],
                        broadcast_bytes: int = svm.DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``entity_id, labels, scores`` of every title that has entries in all ``views``.

    The weights have at most one row per view and bucket; they are broadcast in
    blocks that fit ``broadcast_bytes``, so terms meet them where they are.
    """
    holders: dict[int, list[str]] = {i: [] for i in range(len(labels))}  # label -> columns with its weight
    for k, block in enumerate(svm.weight_blocks(weights, len(labels), broadcast_bytes)):
        side = block.of(weights).select("view", "bucket", *[F.col(f"w_{i}").alias(f"b{k}_{i}") for i in block.labels])
        terms = terms.join(F.broadcast(side), ["view", "bucket"], "left")
        for i in block.labels:
            holders[i].append(f"b{k}_{i}")
    each = {i: f"coalesce({', '.join([*columns, '0D'])})" for i, columns in holders.items()}
    sums = terms.groupBy("entity_id").agg(
        *[F.expr(f"count_if(view = '{v}') AS n_{v}") for v in views],
        *[F.expr(f"sum(if(view = '{v}', {each[i]}, 0D)) AS m_{v}_{i}") for v in views for i in each])
    votes = [f"({' + '.join(f'int(m_{v}_{i} > 0)' for v in views)}) / {len(views)}D" for i in each]
    scored = sums.filter(" AND ".join(f"n_{v} > 0" for v in views)).select(
        "entity_id", F.array(*map(F.expr, votes)).alias("scores"))
    names = F.array(*map(F.lit, labels))
    chosen = F.filter(F.transform("scores", lambda s, i: F.when(s > 0.5, F.get(names, i))), lambda name: name.isNotNull())
    return scored.select("entity_id", chosen.alias("labels"), "scores")


def read_entries(spark: SparkSession, folders: dict[str, str], files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Streams over the Parquet files of plot records, keyword pairs and cast pairs arriving in ``folders``, by view."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return {view: reader.schema(RECORD_SCHEMA if view == "plot" else TAG_SCHEMA).parquet(folder)
            for view, folder in folders.items()}


def predict_arriving(entries: dict[str, DataFrame], model_dir: str, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start predicting from streams of entries; see ``current_predictions`` for the table.

    ``entries`` needs a stream for every view that the saved models use.  Titles
    that were labelled when the models were saved get no prediction.
    """
    spark = next(iter(entries.values())).sparkSession
    saved = spark.read.parquet(f"{model_dir}/views").collect()  # one row per view
    views = [v for v in dataset.ALL_VIEWS if v in {r["view"] for r in saved}]
    if missing := set(views) - set(entries):
        raise ValueError(f"no entries for the views {sorted(missing)}")
    labels = [name for _, name in vocabulary_labels(spark.read.parquet(f"{model_dir}/vocabulary"))]
    terms = entry_terms({v: entries[v] for v in views}, saved[0]["num_buckets"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.sparkSession.read.parquet(f"{model_dir}/labelled")
        batch.join(labelled, "entity_id", "left_anti").write.mode("overwrite").parquet(
            f"{state_dir}/predictions/batch={batch_id}")

    writer = running_predictions(terms, _entry_weights(spark, model_dir), views, labels).writeStream.outputMode(
        "update").foreachBatch(handle).option("checkpointLocation", f"{state_dir}/_progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_predictions(spark: SparkSession, state_dir: str) -> DataFrame:
    """``entity_id, labels, scores``: every title's latest prediction."""
    written = spark.read.schema(PREDICTION_SCHEMA + ", batch bigint").parquet(f"{state_dir}/predictions")
    return written.groupBy("entity_id").agg(F.max_by(F.struct("labels", "scores"), "batch").alias("latest")).select(
        "entity_id", "latest.labels", "latest.scores")

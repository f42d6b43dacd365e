"""Parsing, feature, label and dataset jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the tables
(``plot_dump``, ``cast_dump``, ``keyword_dump``, ``genre_dump``,
``label_vocab``, ... as ``<name>.parquet``) and returns a DataFrame.  Parsed
inputs are shared between the jobs of one session through ``genre_data``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.operators import approx, dataset, features, labels as labelops, titles
from polylabel.operators.common import union_all
from polylabel.plans.classify import GenreData
from polylabel.sources import dumps, parsers, sinks

log = logging.getLogger(__name__)

_DATA: dict[tuple, tuple[tuple, GenreData]] = {}


def _files_version(spark: SparkSession, directory: str) -> tuple:
    """Changes when a file of the input tables does; lists the files without reading them."""
    tables = ["plot_dump", "cast_dump", "keyword_dump", "genre_dump", "label_vocab"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{directory.rstrip('/')}/{name}.parquet" for name in tables])
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def genre_data(spark: SparkSession, directory: str, sample_rate: float = 1.0, **options) -> GenreData:
    """The parsed inputs of ``directory`` for this session, or a sample of them.

    Parsed tables and trained runs are shared by later jobs on the same folder
    and options until its files change or ``release_inputs`` drops them.
    """
    key = (spark.sparkContext.applicationId, directory.rstrip("/"), tuple(sorted(options.items())))
    version = _files_version(spark, directory)
    known, data = _DATA.get(key, (None, None))
    if known != version:
        if data is not None:
            data.release()
        data = GenreData.from_directory(spark, directory, **options)
        _DATA[key] = version, data
    return data if sample_rate == 1 else data.sample(sample_rate)


def release_inputs() -> None:
    """Forget every parsed table and trained run that jobs share."""
    for _, data in _DATA.values():
        data.release()
    _DATA.clear()


# -- dumps and parsers -----------------------------------------------------

def strip_list_header(spark: SparkSession, directory: str) -> DataFrame:
    """Data sections of the plot, cast, keyword and genre dumps: ``dump, file, line_no, line``."""
    d = genre_data(spark, directory)
    return union_all([
        d.plot_data.select(F.lit("plot").alias("dump"), *dumps.LINE_COLUMNS),
        d.cast_data.select(F.lit("cast").alias("dump"), *dumps.LINE_COLUMNS),
        d.keyword_data.select(F.lit("keywords").alias("dump"), *dumps.LINE_COLUMNS),
        d.genre_data.select(F.lit("genres").alias("dump"), *dumps.LINE_COLUMNS),
    ])


def number_plot_records(spark: SparkSession, directory: str) -> DataFrame:
    """``file, line_no, record_no`` for every non-separator plot data line."""
    d = genre_data(spark, directory)
    return parsers.number_plot_records(d.plot_data, d.block_lines).select("file", "line_no", "record_no")


def assemble_plot_records(spark: SparkSession, directory: str) -> DataFrame:
    """One row per plot record: ``file, line_no, entity_id, text``."""
    return genre_data(spark, directory).plot_records


def prepare_plot_records(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """Normalised plot listing ``title:::text``, written as text to ``out_dir`` (default: a fresh folder)."""
    lines = genre_data(spark, directory).plot_lines_normalised
    sinks.write_lines(lines, sinks.output_dir(spark, out_dir, "plot-listing"))
    return lines


def parse_plot_text_lines(spark: SparkSession, directory: str) -> DataFrame:
    """The normalised plot listing read back into ``file, line_no, entity_id, text``."""
    return genre_data(spark, directory).plot_texts


def flatten_cast_list(spark: SparkSession, directory: str) -> DataFrame:
    """Cast pairs ``file, line_no, tag, entity_id`` from the grouped Latin-1 list."""
    return genre_data(spark, directory).cast_pairs


def prepare_cast_pairs(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """Normalised ``person<TAB>title`` listing, written as text to ``out_dir`` (default: a fresh folder)."""
    lines = parsers.render_cast_lines(genre_data(spark, directory).cast_pairs)
    sinks.write_lines(lines, sinks.output_dir(spark, out_dir, "cast-listing"))
    return lines


def parse_keyword_pairs(spark: SparkSession, directory: str) -> DataFrame:
    """Keyword pairs ``file, line_no, entity_id, tag``."""
    return genre_data(spark, directory).keyword_pairs


def prepare_keyword_pairs(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """Normalised ``title<TAB>keyword`` listing, written as text to ``out_dir`` (default: a fresh folder)."""
    lines = parsers.render_pair_lines(genre_data(spark, directory).keyword_pairs, "tag")
    sinks.write_lines(lines, sinks.output_dir(spark, out_dir, "keyword-listing"))
    return lines


def parse_genre_pairs(spark: SparkSession, directory: str) -> DataFrame:
    """Genre pairs ``file, line_no, entity_id, label`` (all genres, as written)."""
    return genre_data(spark, directory).genre_pairs


def quarantine_bad_lines(spark: SparkSession, directory: str, out_dir: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Data lines no parser can use: ``dump, file, line_no, line``; see ``set_aside``."""
    return set_aside(genre_data(spark, directory), out_dir, strict)


def set_aside(data: GenreData, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Write the lines no parser can use to ``out_dir`` (default: a fresh folder)
    as the Parquet table ``lines``, with their number per dump in ``counts``;
    ``strict`` fails the job when any line is bad.
    """
    folder = sinks.output_dir(data.spark, out_dir, "bad-lines")
    found = data.bad_lines
    found.write.mode("overwrite").parquet(f"{folder}/lines")
    bad = data.spark.read.schema(found.schema).parquet(f"{folder}/lines")
    counts = {r["dump"]: r["count"] for r in bad.groupBy("dump").count().collect()}  # one row per dump
    log.info("unparseable data lines per dump: %s", counts)
    data.spark.createDataFrame(list(counts.items()), "dump string, n bigint").write.mode("overwrite").parquet(f"{folder}/counts")
    if strict and counts:
        raise ValueError(f"unparseable data lines per dump: {counts}")
    return bad


def sample_view_lines(spark: SparkSession, directory: str, rate: float = 0.5, seed: int = 5) -> DataFrame:
    """Repeatable sample of the normalised keyword, cast and plot listings:
    ``file, line_no, line``, each plot record or pair kept or dropped whole."""
    return dumps.sample_lines(genre_data(spark, directory).listing_lines(), rate, seed)


def repair_title_encoding(spark: SparkSession, directory: str) -> DataFrame:
    """``dump, entity_id, repaired_id, n_rows, known``: titles that a dump spells
    in UTF-8 encoded twice, the right spelling, and whether any dump has that."""
    d = genre_data(spark, directory)
    sources = {"plot": d.plot_records, "cast": d.cast_pairs, "keywords": d.keyword_pairs, "genres": d.genre_pairs}
    return titles.misspelled(union_all([rows.select(F.lit(dump).alias("dump"), "entity_id") for dump, rows in sources.items()]))


def build_title_catalogue(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """``entity_id, summaries, keywords, people, genres``: all that the four dumps
    say about a title, written to ``out_dir`` (default: a fresh folder) as Parquet."""
    d = genre_data(spark, directory)
    entries = union_all([rows.select("entity_id", F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, rows, column in [
        ("summaries", d.plot_records, "text"), ("keywords", d.keyword_pairs, "tag"),
        ("people", d.cast_pairs, "tag"), ("genres", d.genre_pairs, "label")]])
    catalogue = titles.catalogue(entries, repair_title_encoding(spark, directory))
    path = sinks.output_dir(spark, out_dir, "title-catalogue")
    catalogue.write.mode("overwrite").parquet(path)
    return spark.read.schema(catalogue.schema).parquet(path)


def person_genre_focus(spark: SparkSession, directory: str) -> DataFrame:
    """How many of each person's titles share one genre, and how common that genre is anyway."""
    d = genre_data(spark, directory)
    return titles.genre_focus(d.cast_pairs, d.encoded_labels)


def restrict_labels(spark: SparkSession, directory: str, rate: float = 0.5, seed: int = 5) -> DataFrame:
    """Labels of the titles left in a keyword sample (``rate``, ``seed``)."""
    d = genre_data(spark, directory)
    sampled = parsers.parse_pairs(dumps.sample_lines(d.keyword_data, rate, seed), "tag")
    return d.encoded_labels.join(sampled.select("entity_id"), "entity_id", "left_semi")


# -- features ----------------------------------------------------------------

def tokenize_plots(spark: SparkSession, directory: str) -> DataFrame:
    """``entity_id, tokens, n_tokens``: every title's plot tokens in record order."""
    return features.tokenize_entities(genre_data(spark, directory).plot_records)


def hash_plot_terms(spark: SparkSession, directory: str) -> DataFrame:
    """``entity_id, bucket, tf``: hashed plot term counts."""
    return genre_data(spark, directory).plot_tf


def fit_plot_idf(spark: SparkSession, directory: str) -> DataFrame:
    """``bucket, df, idf`` over all plot titles."""
    return genre_data(spark, directory).plot_idf


def plot_tfidf(spark: SparkSession, directory: str) -> DataFrame:
    """Plot view features ``entity_id, bucket, value``."""
    return genre_data(spark, directory).plot_features()


def plot_tfidf_min_df(spark: SparkSession, directory: str, k: int = 2) -> DataFrame:
    """Plot features with buckets seen in fewer than ``k`` titles zeroed."""
    return genre_data(spark, directory).plot_features(k)


def hash_keyword_features(spark: SparkSession, directory: str) -> DataFrame:
    """Keyword view features ``entity_id, bucket, value`` (counts)."""
    return genre_data(spark, directory).keyword_features


def hash_cast_features(spark: SparkSession, directory: str) -> DataFrame:
    """Actor view features ``entity_id, bucket, value`` (counts)."""
    return genre_data(spark, directory).cast_features


def binary_tag_features(spark: SparkSession, directory: str) -> DataFrame:
    """Presence flags ``view, entity_id, bucket, value`` for the tag views."""
    d = genre_data(spark, directory)
    return union_all([
        features.binary_tags(d.keyword_features).select(F.lit("keywords").alias("view"), "entity_id", "bucket", "value"),
        features.binary_tags(d.cast_features).select(F.lit("actors").alias("view"), "entity_id", "bucket", "value"),
    ])


def collect_keyword_bags(spark: SparkSession, directory: str) -> DataFrame:
    """``entity_id, tags, n_tags``: sorted keyword bag per title."""
    return features.collect_bags(genre_data(spark, directory).keyword_pairs)


def collect_cast_bags(spark: SparkSession, directory: str) -> DataFrame:
    """``entity_id, tags, n_tags``: sorted bag of people per title."""
    return features.collect_bags(genre_data(spark, directory).cast_pairs)


# -- labels and entities -------------------------------------------------------

def encode_labels(spark: SparkSession, directory: str) -> DataFrame:
    """``entity_id, label_idx, label`` for genre pairs matching the vocabulary."""
    return genre_data(spark, directory).encoded_labels


def multi_hot_labels(spark: SparkSession, directory: str) -> DataFrame:
    """``entity_id, label_vector, n_labels``."""
    d = genre_data(spark, directory)
    return labelops.multi_hot(d.encoded_labels, d.label_ids)


def label_distribution(spark: SparkSession, directory: str) -> DataFrame:
    """Per genre as written: entities, pairs and vocabulary membership."""
    d = genre_data(spark, directory)
    return labelops.label_distribution(d.genre_pairs, d.vocab)


def distinct_entities_per_view(spark: SparkSession, directory: str) -> DataFrame:
    """``view, entity_id`` for the plot, keywords and actors views."""
    return genre_data(spark, directory).entities


def view_coverage(spark: SparkSession, directory: str) -> DataFrame:
    """``view, n``: labelled titles overall, per view and with all views."""
    d = genre_data(spark, directory)
    return dataset.view_coverage(d.label_sets, d.entities)


def common_subset(spark: SparkSession, directory: str) -> DataFrame:
    """Labelled titles that have all three views."""
    d = genre_data(spark, directory)
    return dataset.common_subset(d.label_sets, d.entities)


def join_views(spark: SparkSession, directory: str, views=dataset.ALL_VIEWS) -> DataFrame:
    """Examples: ``entity_id, label_vector, has_plot, has_keywords, has_actors``."""
    d = genre_data(spark, directory)
    chosen = dataset.check_views(views)
    vectors = labelops.multi_hot(d.encoded_labels, d.label_ids).drop("n_labels")
    return dataset.join_views(vectors, d.entities, chosen).select(
        "entity_id", "label_vector", "has_plot", "has_keywords", "has_actors"
    )


def train_test_split(spark: SparkSession, directory: str, fraction: float = 0.7, seed: int = 11) -> DataFrame:
    """``entity_id, split`` for the three-view examples."""
    d = genre_data(spark, directory)
    return d.split(d.examples(), fraction, seed).select("entity_id", "split")


def binary_targets(spark: SparkSession, directory: str) -> DataFrame:
    """``entity_id, label_idx, y`` for every training example and label."""
    d = genre_data(spark, directory)
    train = d.split(d.examples()).filter(F.col("split") == "train")
    return dataset.binary_targets(train, d.label_ids)


# -- sizing estimates ---------------------------------------------------------------

def approx_entities_per_view(spark: SparkSession, directory: str) -> DataFrame:
    """``grp, est_distinct``: estimated distinct titles per view and per label."""
    d = genre_data(spark, directory)
    rows = union_all([
        d.plot_records.select(F.lit("plot").alias("grp"), "entity_id"),
        d.keyword_pairs.select(F.lit("keywords").alias("grp"), "entity_id"),
        d.cast_pairs.select(F.lit("actors").alias("grp"), "entity_id"),
        d.genre_pairs.join(F.broadcast(d.vocab.select("label")), "label").select(
            F.concat(F.lit("label:"), F.col("label")).alias("grp"), "entity_id"
        ),
    ])
    groups = ["plot", "keywords", "actors"] + [f"label:{name}" for _, name in d.labels]
    return approx.distinct_per_group(rows, groups)


def approx_keyword_counts(spark: SparkSession, directory: str) -> DataFrame:
    """``tag, est_count`` for keywords with at least a thousandth of all pairs."""
    return approx.frequent_tags(genre_data(spark, directory).keyword_pairs)


def approx_distinct_plot_buckets(spark: SparkSession, directory: str) -> DataFrame:
    """``n_tokens, est_distinct_tokens, est_distinct_buckets`` of the plot texts."""
    d = genre_data(spark, directory)
    return approx.token_statistics(features.record_tokens(d.plot_records), num_buckets=d.num_buckets)

"""Titles across dumps: spellings, the joined catalogue and people's genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polylabel.functions.expressions import safe_rate, undo_double_encoding
from polylabel.operators.common import checked_broadcast

CATALOGUE_COLUMNS = ["summaries", "keywords", "people", "genres"]


def misspelled(titles: DataFrame) -> DataFrame:
    """``dump, entity_id, repaired_id, n_rows, known``: the double-encoded titles of
    ``dump, entity_id`` rows, and whether their right spelling occurs in any dump."""
    wrong = (titles.withColumn("repaired_id", undo_double_encoding(F.col("entity_id")))
             .filter(F.col("repaired_id").isNotNull())
             .groupBy("dump", "entity_id", "repaired_id").agg(F.count(F.lit(1)).alias("n_rows")))
    found = (titles.select(F.col("entity_id").alias("repaired_id"))
             .join(wrong.select("repaired_id"), "repaired_id", "left_semi").distinct())
    return wrong.join(found.withColumn("_found", F.lit(True)), "repaired_id", "left").select(
        "dump", "entity_id", "repaired_id", "n_rows", F.coalesce("_found", F.lit(False)).alias("known"))


def catalogue(entries: DataFrame, repairs: DataFrame) -> DataFrame:
    """One row per title with the sorted distinct values of each kind.

    ``entries``: ``entity_id, kind, value`` with the kinds of ``CATALOGUE_COLUMNS``.
    Titles that ``repairs`` (as from ``misspelled``) knows by another spelling go
    under that.  Repeats are dropped before titles are brought together, so a
    title with very many of them is spread over tasks until its one row is made.
    """
    spelled = repairs.filter("known").select("entity_id", "repaired_id").distinct()
    values = (entries.join(checked_broadcast(spelled), "entity_id", "left")
              .select(F.coalesce("repaired_id", "entity_id").alias("entity_id"), "kind", "value").distinct())
    return values.groupBy("entity_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("value")))).alias(kind) for kind in CATALOGUE_COLUMNS])


def genre_focus(cast_pairs: DataFrame, encoded_labels: DataFrame) -> DataFrame:
    """``tag, n_titles, main_label, n_main, share, base_share`` per person with a labelled title.

    ``main_label`` is the label that most of the person's titles have (ties: the
    smaller ``label_idx``); ``base_share`` is its share of all labelled titles with a cast.
    """
    labels = encoded_labels.groupBy("entity_id").agg(F.collect_set(F.struct("label_idx", "label")).alias("labels"))
    credits = cast_pairs.select("tag", "entity_id").distinct().join(labels, "entity_id")
    sizes = credits.groupBy("tag").agg(F.count(F.lit(1)).alias("n_titles"))
    each = credits.select("tag", F.explode("labels").alias("l")).groupBy("tag", "l").agg(F.count(F.lit(1)).alias("n"))
    main = each.groupBy("tag").agg(F.max(F.struct("n", (-F.col("l.label_idx")).alias("rank"), F.col("l.label").alias("label"))).alias("m"))
    shown = labels.join(cast_pairs.select("entity_id"), "entity_id", "left_semi")
    base = shown.select(F.explode("labels").alias("l")).groupBy(F.col("l.label").alias("main_label")).agg(F.count(F.lit(1)).alias("_with"))
    every = shown.count()
    return (sizes.join(main, "tag").select("tag", "n_titles", F.col("m.label").alias("main_label"), F.col("m.n").alias("n_main"))
            .join(F.broadcast(base), "main_label")
            .select("tag", "n_titles", "main_label", "n_main", safe_rate(F.col("n_main"), F.col("n_titles")).alias("share"),
                    safe_rate(F.col("_with"), F.lit(every)).alias("base_share")))

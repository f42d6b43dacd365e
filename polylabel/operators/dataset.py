"""Examples: which entities have which views, joins of views and labels,
the train/test split and per-label binary targets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polylabel.functions.expressions import repeatable_draw
from polylabel.operators.common import union_all

ALL_VIEWS = ("plot", "keywords", "actors")


def check_views(views) -> list[str]:
    """Validate a view selection; returns the views in canonical order."""
    if isinstance(views, str):
        views = [views]
    chosen = list(views) if views is not None else []
    if not chosen:
        raise ValueError("at least one view must be selected")
    unknown = [v for v in chosen if v not in ALL_VIEWS]
    if unknown:
        raise ValueError(f"unknown views: {unknown}; choose from {list(ALL_VIEWS)}")
    return [v for v in ALL_VIEWS if v in chosen]


def check_fraction(fraction: float) -> float:
    f = float(fraction)
    if not (0.0 < f < 1.0):
        raise ValueError(f"training fraction must be in (0, 1), got {fraction}")
    return f


def view_entities(sources: dict[str, DataFrame]) -> DataFrame:
    """``view, entity_id``: distinct titles per view.

    ``sources`` maps a view name to any frame with an ``entity_id`` column
    (plot records, keyword pairs, cast pairs).
    """
    return union_all(
        [df.select(F.lit(v).alias("view"), "entity_id") for v, df in sources.items()]
    ).distinct()


def view_flags(entities: DataFrame) -> DataFrame:
    """``entity_id, has_plot, has_keywords, has_actors`` from ``view_entities``."""
    return entities.groupBy("entity_id").agg(
        *[F.max(F.col("view") == v).alias(f"has_{v}") for v in ALL_VIEWS]
    ).select("entity_id", *[F.coalesce(F.col(f"has_{v}"), F.lit(False)).alias(f"has_{v}") for v in ALL_VIEWS])


def join_views(labelled: DataFrame, entities: DataFrame, views=ALL_VIEWS) -> DataFrame:
    """Labelled entities present in every selected view, with view flags.

    ``labelled`` is any per-entity frame (e.g. multi-hot label vectors).
    """
    return labelled.join(_with_views(entities, views), "entity_id")


def unlabelled_entities(labelled: DataFrame, entities: DataFrame, views=ALL_VIEWS) -> DataFrame:
    """Entities present in every selected view, with view flags, that have no label."""
    return _with_views(entities, views).join(labelled, "entity_id", "left_anti")


def _with_views(entities: DataFrame, views) -> DataFrame:
    every = reduce(lambda a, b: a & b, [F.col(f"has_{v}") for v in check_views(views)])
    return view_flags(entities.filter(F.col("view").isin(*ALL_VIEWS))).filter(every)


def common_subset(labelled: DataFrame, entities: DataFrame) -> DataFrame:
    """Labelled entities that have all three views."""
    return join_views(labelled.select("entity_id").distinct(), entities, ALL_VIEWS).select("entity_id")


def view_coverage(labelled: DataFrame, entities: DataFrame) -> DataFrame:
    """``view, n``: labelled entities, per view, and with all three views."""
    flags = labelled.select("entity_id").distinct().join(view_flags(entities), "entity_id", "left")
    all_three = F.coalesce(F.col("has_plot") & F.col("has_keywords") & F.col("has_actors"), F.lit(False))
    row = flags.agg(
        F.count(F.lit(1)).alias("labelled"),
        *[F.count_if(F.coalesce(F.col(f"has_{v}"), F.lit(False))).alias(v) for v in ALL_VIEWS],
        F.count_if(all_three).alias("all"),
    )
    names = ["labelled", *ALL_VIEWS, "all"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("view"), F.col(n).cast("bigint").alias("n")) for n in names])
    )
    return row.select(stacked.alias("s")).select("s.view", "s.n")


def split_examples(examples: DataFrame, fraction: float = 0.7, seed: int = 11, key: str = "entity_id") -> DataFrame:
    """Add ``split``: 'train' when ``u(seed, key) < fraction``, else 'test'.

    The draw depends only on the key's text, so the split does not change
    with partitioning, order or the presence of other rows.
    """
    f = check_fraction(fraction)
    return examples.withColumn(
        "split", F.when(repeatable_draw(seed, F.col(key).cast("string")) < F.lit(f), "train").otherwise("test")
    )


def binary_targets(train: DataFrame, label_ids: list[int]) -> DataFrame:
    """``entity_id, label_idx, y``: one row per training entity and label.

    ``train`` has ``entity_id, labels`` (array of label indexes).  The label
    grid is generated per row from the vocabulary, not by a join.
    """
    ids = F.array(*[F.lit(i).cast("bigint") for i in label_ids])
    return train.select("entity_id", "labels", F.explode(ids).alias("label_idx")).select(
        "entity_id", "label_idx", F.array_contains("labels", F.col("label_idx")).cast("int").alias("y")
    )

"""Votes, scores, error flags and the error metrics of a classification run.

Scores and flags are long tables keyed by ``entity_id, label_idx`` (plus any
grouping keys such as ``iterations`` or ``view_set``), so sweeps and
comparisons are one grouped job rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polylabel.functions.expressions import safe_rate

METRIC_COLUMNS = [
    "fp", "fp_rate", "fn", "fn_rate", "n_wrong", "wrong_rate", "n_right", "right_rate",
]


def vote_grid(
    test: DataFrame, views: list[str], entity_margins: DataFrame, label_ids: list[int], by: list[str] | None = None
) -> DataFrame:
    """``[by,] entity_id, view, label_idx, margin, vote`` over the full grid of
    test entities, selected views and labels.

    ``test`` has ``entity_id`` (and the ``by`` keys when margins carry them);
    ``entity_margins`` has ``[by,] view, entity_id, m_0 ..``.  A missing margin
    is 0, so an entity without features, or with only untrained buckets,
    votes 0.  The vote is 1 only for a margin strictly above 0.
    """
    by = by or []
    grid = test.select(*by, "entity_id", F.explode(F.array(*[F.lit(v) for v in views])).alias("view"))
    j = grid.join(entity_margins, [*by, "view", "entity_id"], "left")
    cells = F.explode(
        F.array(*[F.struct(F.lit(lid).cast("bigint").alias("label_idx"),
                           F.coalesce(F.col(f"m_{i}"), F.lit(0.0)).alias("margin"))
                  for i, lid in enumerate(label_ids)])
    )
    return j.select(*by, "entity_id", "view", cells.alias("c")).select(
        *by, "entity_id", "view", "c.label_idx", "c.margin", (F.col("c.margin") > 0).cast("int").alias("vote")
    )


def vote_grid_for(grid: DataFrame, entity_margins: DataFrame, label_ids: list[int]) -> DataFrame:
    """Votes over an explicit grid: ``grid`` lists ``[keys,] entity_id, view``
    (every test entity with every model it must be scored by); margins are
    joined on all grid keys that ``entity_margins`` has.  Missing margins
    are 0, and a vote is 1 only for a margin strictly above 0."""
    keys = [c for c in grid.columns if c in entity_margins.columns]
    j = grid.join(entity_margins, keys, "left")
    rest = [c for c in grid.columns if c not in ("entity_id", "view")]
    cells = F.explode(
        F.array(*[F.struct(F.lit(lid).cast("bigint").alias("label_idx"),
                           F.coalesce(F.col(f"m_{i}"), F.lit(0.0)).alias("margin"))
                  for i, lid in enumerate(label_ids)])
    )
    return j.select(*rest, "entity_id", "view", cells.alias("c")).select(
        *rest, "entity_id", "view", "c.label_idx", "c.margin", (F.col("c.margin") > 0).cast("int").alias("vote")
    )


def average_votes(votes: DataFrame, test_labels: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``[by,] entity_id, label_idx, expected, score``: the mean hard vote over
    the selected views, unrounded.  ``test_labels``: ``entity_id, labels``."""
    by = by or []
    s = votes.groupBy(*by, "entity_id", "label_idx").agg(F.avg("vote").alias("score"))
    keys = [c for c in by if c in test_labels.columns] + ["entity_id"]
    return s.join(test_labels.select(*keys, "labels"), keys).select(
        *by,
        "entity_id",
        "label_idx",
        F.array_contains("labels", F.col("label_idx")).cast("int").alias("expected"),
        "score",
    )


def combine_views(votes: DataFrame, labels: DataFrame, view_sets: list[str]) -> DataFrame:
    """``view_set, entity_id, label_idx, expected, score``: scores by the views of
    each set (names joined by '+')."""
    member = F.create_map(*[x for view in sorted({v for s in view_sets for v in s.split("+")}) for x in (
        F.lit(view), F.array(*[F.lit(s) for s in view_sets if view in s.split("+")]))])
    each = votes.select("entity_id", "label_idx", "vote", F.explode(F.element_at(member, F.col("view"))).alias("view_set"))
    return average_votes(each, labels, by=["view_set"])


def pooled_folds(summary: DataFrame) -> DataFrame:
    """One row per label over the folds of a cross-validation.

    ``summary``: metrics with positions for every fold.  Counts are added up;
    ``wrong_rate_sd`` and ``exact_rate_sd`` are the folds' sample standard
    deviations (null with fewer than two folds that have examples).
    """
    total = lambda name: F.sum(name).cast("bigint").alias(name)
    spread = lambda name: F.stddev_samp(name).alias(f"{name}_sd")
    return summary.groupBy("label").agg(
        total("n_test"), total("denominator"), total("fp"), total("fn"), total("n_exact"), spread("wrong_rate"), spread("exact_rate"),
    ).select(
        "label", F.col("n_test").alias("n"), "fp", "fn", safe_rate(F.col("fp") + F.col("fn"), F.col("denominator")).alias("wrong_rate"),
        "wrong_rate_sd", "n_exact", safe_rate(F.col("n_exact"), F.col("n_test")).alias("exact_rate"), "exact_rate_sd")


def error_flags(scores: DataFrame, scoring: str = "majority") -> DataFrame:
    """Add ``fp`` and ``fn`` flags to scores.

    ``majority``: predicted 1 when the score is above 0.5 (a tie is 0).
    ``lenient``: an error needs every view to be wrong: fp when expected 0 and
    score exactly 1, fn when expected 1 and score exactly 0.
    """
    if scoring == "majority":
        pred = F.col("score") > 0.5
        fp = (F.col("expected") == 0) & pred
        fn = (F.col("expected") == 1) & ~pred
    elif scoring == "lenient":
        fp = (F.col("expected") == 0) & (F.col("score") == 1.0)
        fn = (F.col("expected") == 1) & (F.col("score") == 0.0)
    else:
        raise ValueError(f"unknown scoring {scoring!r}; use 'majority' or 'lenient'")
    return scores.withColumn("fp", fp.cast("int")).withColumn("fn", fn.cast("int"))


def _metric_cells(fp: Column, fn: Column, n: Column, legacy_right: bool) -> list[Column]:
    wrong = fp + fn
    right = (n - F.lit(2) * fn) if legacy_right else (n - fp - fn)
    return [
        fp.cast("bigint").alias("fp"),
        safe_rate(fp, n).alias("fp_rate"),
        fn.cast("bigint").alias("fn"),
        safe_rate(fn, n).alias("fn_rate"),
        wrong.cast("bigint").alias("n_wrong"),
        safe_rate(wrong, n).alias("wrong_rate"),
        right.cast("bigint").alias("n_right"),
        safe_rate(right, n).alias("right_rate"),
    ]


def summarize(
    flags: DataFrame,
    labels: list[tuple[int, str]],
    groups: DataFrame | None = None,
    by: list[str] | None = None,
    legacy_right: bool = False,
    with_position: bool = False,
) -> DataFrame:
    """Per-label rows, a ``Total`` row and exact-match counts per group.

    ``flags``: ``[by,] entity_id, label_idx, fp, fn`` over the full grid of
    test entities and labels.  ``groups`` lists the group keys, one row per
    group, so that a group without test entities still gets its rows
    (default: the groups present in ``flags``).

    Output: ``[by,] label, fp, fp_rate, fn, fn_rate, n_wrong, wrong_rate,
    n_right, right_rate, n_exact, exact_rate`` - one row per vocabulary label
    and a ``Total`` row with counts over all ``L * N`` decisions, where ``N``
    is the group's number of test entities.  ``n_exact`` and ``exact_rate``
    are set on the Total row only.  Rates are null when ``N`` is 0.  With
    ``legacy_right``, per-label right counts are ``N - 2 * fn``.
    """
    by = list(by or [])
    L = len(labels)
    if by:
        keys = by
        if groups is None:
            groups = flags.select(*by).distinct()
    else:
        keys = ["_g"]
        flags = flags.withColumn("_g", F.lit(0))
        groups = flags.sparkSession.range(1).select(F.lit(0).alias("_g"))
    per_label = flags.groupBy(*keys, "label_idx").agg(F.sum("fp").alias("_fp"), F.sum("fn").alias("_fn"))
    per_entity = flags.groupBy(*keys, "entity_id").agg((F.sum("fp") + F.sum("fn")).alias("_err"))
    exact = per_entity.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_err") == 0).alias("_exact")
    )
    label_cells = F.explode(
        F.array(*[F.struct(F.lit(i).cast("bigint").alias("label_idx"), F.lit(name).alias("label"),
                           F.lit(pos).alias("position")) for pos, (i, name) in enumerate(labels)])
    )
    grid = groups.select(*keys, label_cells.alias("c")).select(*keys, "c.label_idx", "c.label", "c.position")
    g = grid.join(per_label, [*keys, "label_idx"], "left").join(exact, keys, "left").select(
        *keys,
        "label",
        "position",
        F.coalesce("_fp", F.lit(0)).cast("bigint").alias("_fp"),
        F.coalesce("_fn", F.lit(0)).cast("bigint").alias("_fn"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("_n"),
        F.coalesce("_exact", F.lit(0)).cast("bigint").alias("_exact"),
    )
    label_rows = g.select(
        *keys,
        "label",
        "position",
        *_metric_cells(F.col("_fp"), F.col("_fn"), F.col("_n"), legacy_right),
        F.lit(None).cast("bigint").alias("n_exact"),
        F.lit(None).cast("double").alias("exact_rate"),
        F.col("_n").alias("denominator"),
        F.col("_n").alias("n_test"),
    )
    totals = g.groupBy(*keys).agg(
        F.sum("_fp").alias("_fp"), F.sum("_fn").alias("_fn"), F.max("_n").alias("_n"), F.max("_exact").alias("_exact")
    )
    total_rows = totals.select(
        *keys,
        F.lit("Total").alias("label"),
        F.lit(L).alias("position"),
        *_metric_cells(F.col("_fp"), F.col("_fn"), F.col("_n") * F.lit(L), False),
        F.col("_exact").cast("bigint").alias("n_exact"),
        safe_rate(F.col("_exact"), F.col("_n")).alias("exact_rate"),
        (F.col("_n") * F.lit(L)).alias("denominator"),
        F.col("_n").alias("n_test"),
    )
    out = label_rows.unionByName(total_rows)
    if not by:
        out = out.drop("_g")
    return out if with_position else out.drop("position", "denominator", "n_test")


def entity_diff(scores: DataFrame, labels: list[tuple[int, str]], by: list[str] | None = None) -> DataFrame:
    """``[by,] entity_id, correct, missed, extra``: label names joined by ','
    in vocabulary order; a split vote lists the label as missed or extra."""
    by = by or []
    names = F.create_map(*[x for i, name in labels for x in (F.lit(i).cast("bigint"), F.lit(name))])

    def listed(cond: Column) -> Column:
        picked = F.array_sort(F.collect_list(F.when(cond, F.col("label_idx"))))
        return F.array_join(F.transform(picked, lambda i: F.element_at(names, i)), ",")

    return scores.groupBy(*by, "entity_id").agg(
        listed((F.col("expected") == 1) & (F.col("score") == 1.0)).alias("correct"),
        listed(F.col("expected") > F.col("score")).alias("missed"),
        listed(F.col("expected") < F.col("score")).alias("extra"),
    )


def error_pairs(flags: DataFrame, labels: list[tuple[int, str]]) -> DataFrame:
    """``label, other_label, n_errors, n_both, share`` for every ordered pair of
    different labels: entities with an error on ``label``, and how many of them
    also have one on ``other_label`` (a null share where there are no errors).

    An entity's wrong labels are listed once and paired within that list, which
    the vocabulary bounds.
    """
    wrong = flags.filter((F.col("fp") == 1) | (F.col("fn") == 1)).groupBy("entity_id").agg(
        F.collect_set("label_idx").alias("_wrong"))
    counts = (wrong.select("_wrong", F.explode("_wrong").alias("_a")).select("_a", F.explode("_wrong").alias("_b"))
              .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("n_both")))
    totals = counts.filter(F.col("_a") == F.col("_b")).select("_a", F.col("n_both").alias("n_errors"))
    grid = flags.sparkSession.createDataFrame(
        [(i, j, a, b) for i, a in labels for j, b in labels if i != j],
        "_a bigint, _b bigint, label string, other_label string")
    n_errors, n_both = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_errors", "n_both"))
    return grid.join(counts, ["_a", "_b"], "left").join(totals, "_a", "left").select(
        "label", "other_label", n_errors.alias("n_errors"), n_both.alias("n_both"),
        F.try_divide(n_both.cast("double"), n_errors).alias("share"))


def predicted_labels(scores: DataFrame, labels: list[tuple[int, str]]) -> DataFrame:
    """``entity_id, labels, scores``: each entity's scores in vocabulary order and
    the names of the labels that more than half of the views vote for."""
    order = F.create_map(*[x for place, (i, _) in enumerate(labels) for x in (F.lit(i).cast("bigint"), F.lit(place))])
    names = F.array(*[F.lit(name) for _, name in labels])
    cells = F.array_sort(F.collect_list(F.struct(F.element_at(order, F.col("label_idx")).alias("place"), "score")))
    return scores.groupBy("entity_id").agg(cells.alias("_cells")).select(
        "entity_id",
        F.transform(F.filter("_cells", lambda c: c["score"] > 0.5), lambda c: F.element_at(names, c["place"] + 1)).alias("labels"),
        F.col("_cells.score").alias("scores"),
    )


def vote_tradeoff(scores: DataFrame, labels: list[tuple[int, str]], n_views: int) -> DataFrame:
    """``min_votes, label, tp, fp, fn, precision, recall, f1`` when at least
    ``min_votes`` of the views must vote for a label, for every such number.

    Entities are counted once by label, truth and number of votes; all
    thresholds are sums over that small table.  ``Total`` adds up the labels.
    """
    votes = F.round(F.col("score") * n_views).cast("int")
    counted = scores.groupBy("label_idx", "expected", votes.alias("_votes")).agg(F.count(F.lit(1)).alias("_n"))
    rows = [(int(i), name) for i, name in labels]
    grid = scores.sparkSession.createDataFrame(rows, "label_idx bigint, name string")
    predicted = F.col("_votes") >= F.col("min_votes")
    has = F.col("expected") == 1
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0)).cast("bigint")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        grid.join(counted, "label_idx", "left")
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(n_views))).alias("min_votes"))
        .select("*", F.explode(F.array("name", F.lit("Total"))).alias("label"))
        .groupBy("min_votes", "label")
        .agg(total(has & predicted).alias("tp"), total(~has & predicted).alias("fp"), total(has & ~predicted).alias("fn"))
        .select("min_votes", "label", "tp", "fp", "fn", safe_rate(tp, tp + fp).alias("precision"),
                safe_rate(tp, tp + fn).alias("recall"), safe_rate(2 * tp, 2 * tp + fp + fn).alias("f1"))
    )

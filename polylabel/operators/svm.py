"""Linear SVMs trained by full-batch sub-gradient descent, all models at once.

Every (view, label) model follows the same fixed recurrence, with ``y`` in
{-1, +1}, ``n`` training examples, ``lambda`` the L2 penalty and
``eta_t = 1 / sqrt(t)``::

    w_t = (1 - eta_t * lambda) * w_(t-1)
          + (eta_t / n) * sum { y_i * x_i : y_i * (w_(t-1) . x_i) < 1 }

starting from ``w_0 = 0``, with no intercept.  There is no randomness, so
step ``t`` of a long run equals a run of length ``t``.

Runs of many steps, and all runs on packed features, keep each example in one row
and pass on only the changes of the hinge sums (``descent``).  The rest of this text
is about short runs on features with a row per bucket.

Layout.  The weights of all labels of one view share a row per bucket:
``view, bucket, w_0 .. w_(L-1)``.  One training step is one Spark job:

1. the training features (kept partitioned by entity) are joined to the
   previous weights on ``(view, bucket)`` by a broadcast;
2. a sum over ``(view, entity_id)``, joined back to the rows, gives each its
   entity's margins for all labels (no shuffle: the rows are already
   partitioned by entity);
3. each row's hinge sub-gradient contribution is summed per
   ``(view, bucket)`` with map-side partial aggregation, and the update is
   applied in the same aggregation.

Blocks.  Models are independent, so weights too large for one broadcast are
trained and scored in blocks of views and labels, each in a step of its own.
The hashing dimension bounds the smallest block (one view, one label) at 64 MB,
and the training rows are never shuffled, whatever the size of the data.

Every step of a short run ends in a reliable checkpoint (``spark.checkpoint.dir``): the
plan of step ``t`` does not contain step ``t - 1``, and a lost executor costs
at most one step.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polylabel.operators import descent
from polylabel.operators.common import fixed_plan_session, global_positions, in_session, reliable_checkpoint, union_all

log = logging.getLogger(__name__)

DEFAULT_REG = 0.01
DEFAULT_BROADCAST_BYTES = 256 << 20
ROW_BYTES = 56  # of a broadcast row without its weights
FEW_STEPS = 3  # up to here plain aggregates take less than laying out the examples
TASK_ROWS = 1 << 20  # feature rows for one task of a long run
LONG_ROWS, MOST_LONG = 1 << 12, 16  # features of a long example, and how many of the longest all workers know


def _wcol(i: int) -> str:
    return f"w_{i}"


class Block(NamedTuple):
    """Weights handled together: one view's (every view's if None) and the labels at these positions."""

    view: str | None
    labels: range

    def of(self, rows: DataFrame) -> DataFrame:
        return rows if self.view is None else rows.filter(F.col("view") == self.view)


def weight_blocks(weights: DataFrame, labels: int, broadcast_bytes: int) -> list[Block]:
    """Cut weights into blocks that fit ``broadcast_bytes``; one block if all fit together."""
    rows = {r["view"]: r["count"] for r in weights.groupBy("view").count().collect()}  # one row per view
    if sum(rows.values()) * (ROW_BYTES + 8 * labels) <= broadcast_bytes:
        return [Block(None, range(labels))]
    blocks = []
    for view, count in sorted(rows.items()):
        width = max(1, (broadcast_bytes // count - ROW_BYTES) // 8)
        blocks += [Block(view, range(first, min(first + width, labels))) for first in range(0, labels, width)]
    return blocks


def _join_blocks(parts: list[tuple[Block, DataFrame]], keys: list[str]) -> DataFrame:
    """Put the labels of blocks side by side and their views below each other."""
    views: dict[str | None, list[DataFrame]] = {}
    for block, part in parts:
        views.setdefault(block.view, []).append(part)
    return union_all([reduce(lambda a, b: a.join(b, keys), found) for found in views.values()])


def packed(features: DataFrame) -> DataFrame:
    """Features with one row per example: ``buckets`` and ``values`` in place of ``bucket, value``, in the order of the buckets."""
    keys = [c for c in features.columns if c not in ("bucket", "value")]
    return features.filter("bucket IS NOT NULL").groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "value"))).alias("_f")).select(
        *keys, F.col("_f.bucket").alias("buckets"), F.col("_f.value").alias("values"))


def unpacked(features: DataFrame) -> DataFrame:
    """Features with a row per bucket again."""
    return features.select("*", F.explode(F.arrays_zip("buckets", "values")).alias("_f")).select(
        *[c for c in features.columns if c not in ("buckets", "values")],
        F.col("_f.buckets").alias("bucket"), F.col("_f.values").alias("value"))


def join_examples(features: DataFrame, train: DataFrame) -> DataFrame:
    """Training rows ``view, entity_id, bucket, value, labels, _n`` (packed if the features are).

    ``_n`` is the number of training examples of the row's model key (every
    example counts, with or without features).  With one example set for
    all keys it is a constant; with a set per key it comes from a table with
    one row per key (a handful of rows), which is broadcast.
    """
    if "view" in train.columns:
        counts = train.groupBy("view").agg(F.count(F.lit(1)).alias("_n"))
        return features.join(train, [c for c in features.columns if c in train.columns]).join(F.broadcast(counts), "view")
    n = train.count()
    return features.join(train, "entity_id").withColumn("_n", F.lit(n).cast("bigint"))


def _step(
    fx: DataFrame,
    prev: DataFrame | None,
    label_ids: list[int],
    reg: float,
) -> DataFrame:
    """One step of the models of ``label_ids``.

    ``prev`` (the previous weights) carries ``_t``, its step number, so the
    step size comes from the data and the generated code is the same in
    every step.  Expressions are SQL strings, one call each from Python.

    Plan: margins per (view, entity) from the training rows joined to the
    weights (the only use of the weights' broadcast); the rows joined back
    to their margins on the shared (view, entity) partitioning; hinge
    contributions summed per (view, bucket) with partial aggregation (the
    step's one exchange); the update joins that sum to the previous weights,
    both partitioned by (view, bucket).
    """
    L = len(label_ids)
    ys = [f"CASE WHEN array_contains(labels, CAST({lid} AS BIGINT)) THEN 1.0D ELSE -1.0D END" for lid in label_ids]
    if prev is None:
        rows = fx.selectExpr("view", "bucket", "value", "labels", "_n", *[f"0.0D AS m_{i}" for i in range(L)])
    else:
        side = F.broadcast(prev.select("view", "bucket", *[_wcol(i) for i in range(L)]))
        margins = fx.join(side, ["view", "bucket"]).groupBy("view", "entity_id").agg(
            *[F.expr(f"sum(value * {_wcol(i)}) AS m_{i}") for i in range(L)]
        )
        rows = fx.join(margins.hint("shuffle_hash"), ["view", "entity_id"], "left").selectExpr(
            "view", "bucket", "value", "labels", "_n", *[f"coalesce(m_{i}, 0.0D) AS m_{i}" for i in range(L)]
        )
    aggs = [F.expr("max(_n) AS _n"), F.expr("sum(abs(value)) / max(_n) AS _size")]
    for i in range(L):
        aggs.append(F.expr(f"sum(CASE WHEN ({ys[i]}) * m_{i} < 1.0D THEN ({ys[i]}) * value ELSE 0.0D END) AS g_{i}"))
    g = rows.groupBy("view", "bucket").agg(*aggs)
    if prev is None:
        g = g.selectExpr("*", "0 AS _t", *[f"CAST(NULL AS DOUBLE) AS o_{i}" for i in range(L)])
    else:
        old = prev.selectExpr("view", "bucket", "_t", *[f"{_wcol(i)} AS o_{i}" for i in range(L)])
        g = g.join(old.hint("shuffle_hash"), ["view", "bucket"], "left")
    eta = "(1.0D / sqrt(CAST(_t + 1 AS DOUBLE)))"
    return g.selectExpr(
        "view",
        "bucket",
        "_t + 1 AS _t",
        "_n",
        "_size",
        *[
            f"(1.0D - {eta} * {float(reg)!r}D) * coalesce(o_{i}, 0.0D) + ({eta} / CAST(_n AS DOUBLE)) * g_{i} AS {_wcol(i)}"
            for i in range(L)
        ],
    )


def training_steps(
    features: DataFrame,
    train: DataFrame,
    label_ids: list[int],
    snapshots: list[int],
    reg: float = DEFAULT_REG,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Train one model per ``(view, label)`` and yield ``iterations, weights`` at
    every iteration count in ``snapshots``, in ascending order, as it is reached.

    ``features``: ``view, entity_id, bucket, value`` (any entities; only those
    in ``train`` are used).  ``view`` is the model key: one model per label
    is trained for each distinct value, so several independent runs (one per
    view, per encoding, ...) can share the loop.  ``train``: ``entity_id,
    labels`` (one example set for all keys) or ``view, entity_id, labels``
    (an example set per key), with ``labels`` the array of label indexes the
    entity has; every example counts in its key's ``n``, with or without
    features.  Features may be ``packed``; ``train`` may then say in ``copies`` how
    many examples share an entity, whose margins add up.  If they have a key ``source`` in place
    of ``view``, and ``train`` has both, models share the features of a source.

    Weights are wide: ``view, bucket, _size, w_0 .. w_(L-1)`` (``w_i`` belongs
    to ``label_ids[i]``, ``_size`` is the bucket's summed absolute feature value
    over ``n``).  Zero iterations give no rows: every weight is 0.
    """
    keep = sorted(set(snapshots))
    if keep and keep[0] < 0:
        raise ValueError("iterations must be >= 0")
    L = len(label_ids)
    wide = ["view", "bucket", "_size", *map(_wcol, range(L))]
    if 0 in keep:
        yield 0, features.sparkSession.createDataFrame(
            [], "view string, bucket int, _size double, " + ", ".join(f"{_wcol(i)} double" for i in range(L)))
    if not keep or keep[-1] == 0:
        return
    if keep[-1] > FEW_STEPS or "buckets" in features.columns:
        examples = join_examples(features if "buckets" in features.columns else packed(features), train)
        yield from _long_run(examples, label_ids, [t for t in keep if t], reg, broadcast_bytes)
        return
    # The checkpoint keeps the (view, entity) hash partitioning and sort, so no
    # step exchanges these rows; a lost executor re-reads instead of re-parsing.
    spark = features.sparkSession
    own = fixed_plan_session(spark)
    rows = reliable_checkpoint(join_examples(features, train))
    fx = reliable_checkpoint(in_session(rows, own).repartition("view", "entity_id").sortWithinPartitions("view", "entity_id"))
    first = reliable_checkpoint(_step(fx, None, label_ids, reg))
    blocks = weight_blocks(first, L, broadcast_bytes)
    log.info("weights in %d blocks", len(blocks))
    current = [block.of(first).select("view", "bucket", "_t", "_n", "_size", *[
        F.col(_wcol(i)).alias(_wcol(k)) for k, i in enumerate(block.labels)]) for block in blocks]
    for t in range(1, keep[-1] + 1):
        started = time.time()
        if t > 1:
            current = [reliable_checkpoint(_step(block.of(fx), prev, [label_ids[i] for i in block.labels], reg))
                       for block, prev in zip(blocks, current)]
        log.info("step %d took %.2fs", t, time.time() - started)
        if t in keep:
            named = [part.select("view", "bucket", *(["_size"] if block.labels.start == 0 else []), *[
                F.col(_wcol(k)).alias(_wcol(i)) for k, i in enumerate(block.labels)]) for block, part in zip(blocks, current)]
            yield t, in_session(_join_blocks(list(zip(blocks, named)), ["view", "bucket"]).select(*wide), spark)


def _long_run(rows: DataFrame, label_ids: list[int], snapshots: list[int], reg: float,
              broadcast_bytes: int) -> Iterator[tuple[int, DataFrame]]:
    """``training_steps`` for many steps, each of which passes on only the changes of the hinge sums.

    ``rows``: packed examples ``view, entity_id, buckets, values, labels, _n``.
    Labels whose weights don't fit ``broadcast_bytes`` together are trained one
    group after the other; snapshots then come when the last group reaches them.
    """
    spark = rows.sparkSession
    own = fixed_plan_session(spark)
    copies = F.col("copies") if "copies" in rows.columns else F.lit(1)
    rows = reliable_checkpoint(rows.select("view", "entity_id", "labels", copies.cast("int").alias("copies"), "_n", "buckets", "values"))
    sizes = unpacked(rows.select("view", "_n", "buckets", "values")).groupBy("view", "bucket").agg(
        F.max("_n").alias("_n"), (F.sum(F.abs("value")) / F.max("_n")).alias("_size"), F.count(F.lit(1)).alias("_rows"))
    places = reliable_checkpoint(global_positions(sizes.withColumn("_key", F.struct("view", "bucket")), "_key").select(
        "view", "bucket", "_n", "_size", "_rows", (F.col("position") - 1).cast("int").alias("place")))
    # One row per view, in the order of the places.
    views = places.groupBy("view").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("weights"),
                                       F.max("_n").alias("n"), F.sum("_rows").alias("rows")).orderBy("first").collect()
    if not views:
        yield from ((t, places.selectExpr("view", "bucket", "_size", *[f"0.0D AS {_wcol(i)}" for i in range(len(label_ids))]))
                    for t in snapshots)
        return
    tasks = max(spark.sparkContext.defaultParallelism, sum(v["rows"] for v in views) // TASK_ROWS)
    own.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    # The hashing dimension bounds the buckets of a view; four bytes each tell workers the places of all weights.
    numbers = places.select("place", "bucket").toArrow()
    buckets = np.empty(numbers.num_rows, np.int32)
    buckets[numbers["place"].to_numpy()] = numbers["bucket"].to_numpy()
    known = {v["view"]: (v["first"], buckets[v["first"]:v["first"] + v["weights"]]) for v in views}
    examples = in_session(reliable_checkpoint(rows.repartition(tasks, "view", "entity_id").select(
        "view", "labels", "copies", "buckets", "values").mapInArrow(
        descent.weight_places(known), "labels array<bigint>, copies int, places array<int>, values array<double>")), own)
    examples = examples.withColumn("id", F.monotonically_increasing_id())
    # A hot title's few rows; all other examples send their features with each change.
    found = examples.filter(F.size("places") > LONG_ROWS).orderBy(F.desc(F.size("places")), "id").limit(MOST_LONG).toArrow()
    longest = spark.sparkContext.broadcast((found["id"].to_pylist(), *(
        [row.values.to_numpy() for row in found[name]] for name in ("places", "values")))) if found.num_rows else None
    width = max(1, broadcast_bytes // (descent.WEIGHT_BYTES * sum(v["weights"] for v in views)))
    groups = [range(first, min(first + width, len(label_ids))) for first in range(0, len(label_ids), width)]
    log.info("labels in %d groups, examples in %d tasks", len(groups), tasks)
    done: dict[int, list[DataFrame]] = {t: [] for t in snapshots}
    for group in groups:
        models = descent.Models(uuid.uuid4().hex, [label_ids[i] for i in group], float(reg), [(v["weights"], v["n"]) for v in views],
                                longest)
        named = "view string, bucket int, _size double, " + ", ".join(f"{_wcol(i)} double" for i in group)
        changes: list = []
        for t in range(1, snapshots[-1] + 1):
            started = time.time()
            found = examples.mapInArrow(descent.hinge_changes(models, changes), "cell bigint, value double")
            summed = found.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
            place, label = np.divmod(summed["cell"].to_numpy(), len(group) + 1)
            changes.append(spark.sparkContext.broadcast(
                (place.astype(np.int32), label.astype(np.int16), summed["value"].to_numpy())))
            log.info("step %d took %.2fs, %d changes", t, time.time() - started, len(place))
            if t in done:
                done[t].append(reliable_checkpoint(places.select("view", "bucket", "_size", "place").mapInArrow(
                    descent.current_weights(models, changes), named)))
                if group is groups[-1]:
                    first, *others = done[t]
                    yield t, reduce(lambda a, b: a.join(b.drop("_size"), ["view", "bucket"]), others, first)
        for change in changes:
            change.destroy()


def train_linear_svms(
    features: DataFrame,
    train: DataFrame,
    label_ids: list[int],
    iterations: int,
    reg: float = DEFAULT_REG,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """The weights after ``iterations`` steps; parameters and columns as in ``training_steps``."""
    ((_, weights),) = training_steps(features, train, label_ids, [iterations], reg, broadcast_bytes)
    return weights


# A weight below this part of what its bucket's features could add up to is the
# rounding residue of a sum that cancels, and counts as zero.
RESIDUE = 1e-12


def long_weights(wide: DataFrame, label_ids: list[int], keep_zero: bool = False) -> DataFrame:
    """Unpivot wide weights to ``view, label_idx, bucket, weight``; without
    ``keep_zero`` only weights that are not 0 or mere rounding residue."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(lid).cast("bigint").alias("label_idx"), F.col(_wcol(i)).alias("weight"))
                  for i, lid in enumerate(label_ids)])
    )
    out = wide.select("view", "bucket", "_size", cells.alias("c")).select("view", "c.label_idx", "bucket", "c.weight", "_size")
    return (out if keep_zero else out.filter(F.abs("weight") > RESIDUE * F.col("_size"))).drop("_size")


def margins(
    features: DataFrame,
    weights: DataFrame,
    label_ids: list[int],
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``view, entity_id, m_0 .. m_(L-1)``: dot products of each entity's
    features with every model of its view.

    Buckets without a weight add 0; entities without features get no row
    (callers start from the entity grid and fill 0).  The weights are
    broadcast in blocks that fit ``broadcast_bytes``.
    """
    parts = []
    for block in weight_blocks(weights, len(label_ids), broadcast_bytes):
        side = F.broadcast(block.of(weights).select("view", "bucket", *[_wcol(i) for i in block.labels]))
        parts.append((block, block.of(features).join(side, ["view", "bucket"]).groupBy("view", "entity_id").agg(
            *[F.sum(F.col("value") * F.col(_wcol(i))).alias(f"m_{i}") for i in block.labels])))
    return _join_blocks(parts, ["view", "entity_id"])

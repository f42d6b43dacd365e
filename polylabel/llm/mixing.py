"""Mixing sources to target weights with balanced sampling by the cube method.

A source that should give ``r`` times its words takes every document
``floor(r)`` times; the fraction is each document's chance of one more copy.
The chances are then settled to 0 or 1 by a random walk that keeps two totals
fixed, the number of documents and the number of words: of three open
documents, the walk moves along the direction that changes neither total until
one of them is settled.  Blocks of documents are walked in parallel; the two
documents a block may leave open meet those of other blocks, until each source
has at most two.  Once these have landed, single documents are taken or left if that
brings a source nearer to its target, which matters for small ones.
"""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polylabel.llm.tables import keep_large, keep_side, keep_small, read_table, with_free_names, words

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_ROWS = 1000
_EXACT = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words each source should give, from ``source, source_size, n_docs`` (one row per source).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total of all sizes.  None gives over ``max_repeats`` times its size: in
    order of size per weight, a source is full if even its share of what the
    earlier ones left exceeds that.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    most = F.col("source_size") * F.lit(float(max_repeats))
    by_room = Window.orderBy(most / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    later_weight = F.sum("_weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (total - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))) / later_weight
    leveled = weighed.withColumn("_level", level).withColumn("_full", most / F.col("_weight") < F.col("_level"))
    share = F.max(F.when(~F.col("_full"), F.col("_level"))).over(Window.partitionBy())
    return leveled.select("source", "source_size", "n_docs",
                          F.when(F.col("_full"), most).otherwise(share * F.col("_weight")).alias("target"))


def walk(chance: np.ndarray, size: np.ndarray, rng: random.Random, land: bool) -> np.ndarray:
    """Settle chances to 0 or 1 at fixed totals of documents and sizes; at most two stay open unless ``land``."""
    p, s = chance.tolist(), size.tolist()
    active: list[int] = []

    def settle(direction: list[float]) -> None:
        up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(active, direction) if d)
        down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(active, direction) if d)
        step = up if rng.random() * (up + down) < down else -down
        for i, d in zip(active, direction):
            moved = p[i] + step * d
            p[i] = 0.0 if moved < _EXACT else 1.0 if moved > 1 - _EXACT else moved
        active[:] = [i for i in active if 0 < p[i] < 1]

    for i in range(len(p)):
        if 0 < p[i] < 1:
            active.append(i)
        if len(active) == 3:
            a, b, c = (s[j] for j in active)
            scale = max(abs(c - b), abs(a - c), abs(b - a))
            settle([(c - b) / scale, (a - c) / scale, (b - a) / scale] if scale else [1.0, -1.0, 0.0])
    while len(active) == 2 and s[active[0]] == s[active[1]]:
        settle([1.0, -1.0])
    if land and len(active) == 2:  # keep the words, give up the number of documents
        a, b = (s[j] for j in active)
        settle([b / max(a, b), -a / max(a, b)])
    for i in active if land else []:
        p[i] = float(rng.random() < p[i])
    return _near_total(np.array(p), chance, size) if land else np.array(p)


def _near_total(settled: np.ndarray, chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Take or leave single documents as long as that brings the words taken nearer to what the chances promise."""
    is_open = (chance > 0) & (chance < 1)
    missing = ((chance - settled) * size).sum()
    while is_open.any():
        left = np.where(is_open, np.abs(missing - np.where(settled == 0, size, -size)), np.inf)
        best = int(left.argmin())
        if left[best] >= abs(missing) - _EXACT:
            break
        missing -= size[best] if settled[best] == 0 else -size[best]
        settled[best] = 1 - settled[best]
    return settled


def _walk_block(level: int, land: bool):
    def run(block: pa.Table) -> pa.Table:
        key, size, chance = (block[name].to_numpy() for name in ("_order", "_size", "_chance"))
        order = np.lexsort((size, key, -size) if land else (size, key))  # at the end, the smallest come last
        seed = zlib.crc32(repr((level, block["_source"][0].as_py(), int(key.min()))).encode())
        settled = np.empty(len(order))
        settled[order] = walk(chance[order], size[order], random.Random(seed), land)
        return block.set_column(block.schema.get_field_index("_chance"), "_chance", pa.array(settled))
    return run


def mix(docs: DataFrame, size: Column, keep=keep_large, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``_size``, ``_source_size``, ``_target`` and ``_copies`` to documents.

    ``keep`` computes the first pass once.  Chances come from ``doc_id`` and
    size alone, so reruns agree.  Documents without words take part by number;
    a source without any words is left out.  Rows that repeat are documents of
    their own, and null is a source like any other.
    """
    sized = docs.withColumn("_size", size.cast("bigint"))
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = keep_side(source_targets(sizes).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"), F.col("n_docs").alias("_n_docs")))
    n_largest = largest = targets.agg(F.max("_n_docs")).first()[0] or 0
    repeats = F.coalesce(F.try_divide("_target", "_source_size"), F.lit(0.0))
    whole = F.floor(repeats + _EXACT)
    open_docs = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
                 .withColumns({"_whole": whole.cast("int"), "_chance": F.greatest(repeats - whole, F.lit(0.0)),
                               "_order": F.xxhash64("doc_id", "_size")}))
    settled, level = [], 0
    while True:
        land = largest <= block_rows
        blocks = F.ceil(F.col("_n_docs") / F.lit(block_rows * 50 ** level))
        block = F.lit(0) if land else F.pmod(F.xxhash64("_order", F.lit(level)), blocks)
        walked = open_docs.groupBy("_source", block.alias("_block")).applyInArrow(
            _walk_block(level, land), open_docs.schema)
        if land:
            settled.append(walked)
            break
        walked = keep(walked, "mixing") if level == 0 else keep_small(walked)
        is_open = (F.col("_chance") > 0) & (F.col("_chance") < 1)
        settled.append(walked.filter(~is_open))
        open_docs = walked.filter(is_open)
        # a block leaves two documents open at most
        largest, level = 2 * math.ceil(n_largest / (block_rows * 50 ** level)), level + 1
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.unionByName(more)
    return mixed.withColumn("_copies", (F.col("_whole") + F.col("_chance")).cast("int")).drop(
        "_whole", "_chance", "_order", "_source", "_n_docs")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: documents repeated as often as it takes them, with their own columns, whatever their names.

    Only ids and sizes are settled; texts of any length are joined back to their
    number of copies.  An empty table stays empty.
    """
    def mixed(docs: DataFrame) -> DataFrame:
        rows = keep_large(docs.select("*", F.monotonically_increasing_id().alias("_row"),
                                      F.size(words(F.col("text"))).alias("_words")), "mixing")
        taken = mix(keep_small(rows.select("doc_id", "source", "_row", "_words")), F.col("_words"),
                    keep=lambda df, _: keep_small(df)).filter("_copies > 0").select("_row", "_copies")
        copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
        return rows.join(taken, "_row").select(*docs.columns, copies.alias("_copy")).drop("_copy")

    return with_free_names(docs, mixed)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).alias("n_words"))
    kept = keep_small(docs)
    mixed = mix(kept, F.col("n_words"), keep=lambda df, _: keep_small(df))
    return mixed.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                        F.col("_target").alias("target"), (F.col("_copies") * F.col("_size")).alias("taken"),
                        "source", F.col("_copies").alias("copies"))

"""Placing documents into shards by descending a weighted hash tree.

The tree has regions, racks and shards.  At each level every child draws
``-ln(u) / weight`` with ``u`` hashed from the document's key and the child's
name; the smallest draw wins.  A child's draw depends on nothing but its own
name and weight, so a changed weight moves documents only into or out of the
subtree whose weight changed.  New shards join as a region of their own: no
other subtree changes, hence documents move into the new shard and nowhere else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polylabel.llm.tables import read_table, with_free_names

ROOT = "root"
LEVELS = 3
BASE_SHARDS = 32

# A tree: parent node -> [(child node, weight)]; the leaves are named by shard number.
Tree = dict[str, list[tuple[str, float]]]


def plan_tree(shards: int, regions: int = 2, racks: int = 4) -> Tree:
    """Spread the first ``BASE_SHARDS`` equal shards over ``regions`` x ``racks`` and
    add the others one by one, so a larger plan is the smaller one grown.

    Inner weights are the sums below them.
    """
    tree: Tree = {}
    for shard in range(min(shards, BASE_SHARDS)):
        region = f"region{shard % regions}"
        rack = f"{region}/rack{shard // regions % racks}"
        tree.setdefault(rack, []).append((str(shard), 1.0))
    tree = _with_inner_nodes(tree)
    for shard in range(BASE_SHARDS, shards):
        tree = add_shard(tree, shard)
    return tree


def add_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, alone in a new region."""
    region = f"region-of-{shard}"
    racks = {parent: kids for parent, kids in tree.items() if parent.count("/") == 1}
    return _with_inner_nodes(racks | {f"{region}/rack0": [(str(shard), weight)]})


def reweigh(tree: Tree, weights: dict[int, float]) -> Tree:
    """The tree with other weights for some shards."""
    racks = {parent: [(k, weights.get(int(k), w)) for k, w in kids]
             for parent, kids in tree.items() if parent.count("/") == 1}
    return _with_inner_nodes(racks)


def _with_inner_nodes(racks: Tree) -> Tree:
    tree: Tree = dict(racks)
    for rack, kids in sorted(racks.items()):
        tree.setdefault(rack.split("/")[0], []).append((rack, sum(w for _, w in kids)))
    for region in sorted({rack.split("/")[0] for rack in racks}):
        tree.setdefault(ROOT, []).append((region, sum(w for _, w in tree[region])))
    return tree


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard a key belongs to; equal keys share a shard, and null is a key like any other."""
    children = F.create_map(*[part for parent, kids in tree.items() for part in (
        F.lit(parent), F.array(*[F.struct(F.lit(k).alias("node"), F.lit(float(w)).alias("weight"))
                                 for k, w in kids if w > 0]))])

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["node"]), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node"))

    node = F.lit(ROOT)
    for _ in range(LEVELS):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["node"]
    return node.cast("int")


def place(docs: DataFrame, tree: Tree, rows_per_bucket: int = 20_000) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents (columns of those names are replaced, all others kept).

    Slots number a shard's documents 0, 1, ... without gaps, in hashed order.
    No task holds a whole shard: documents are numbered within buckets of about
    ``rows_per_bucket``, and each bucket starts where the earlier ones end.
    Repeated rows get slots of their own; an empty table stays empty.  Nulls and
    texts of any length make no difference, as only ``doc_id`` is looked at.
    """
    return with_free_names(docs.drop("shard", "slot"), lambda docs: _place(docs, tree, rows_per_bucket))


def _place(docs: DataFrame, tree: Tree, rows_per_bucket: int) -> DataFrame:
    shards = sum(len(kids) for parent, kids in tree.items() if parent.count("/") == 1)
    buckets = max(1, math.ceil(docs.count() / shards / rows_per_bucket))

    def placed(df: DataFrame) -> DataFrame:
        key = F.col("doc_id")
        return df.withColumns({"shard": shard_of(key, tree),
                               "_bucket": F.pmod(F.xxhash64(key, F.lit("bucket")), F.lit(buckets)).cast("int")})

    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed(docs.select("doc_id")).groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_bucket").orderBy(F.xxhash64("doc_id"), "doc_id")
    numbered = placed(docs).withColumn("_nth", F.row_number().over(within) - 1)
    return (numbered.join(starts, ["shard", "_bucket"])
            .select(*docs.columns, "shard", (F.col("_start") + F.col("_nth")).cast("bigint").alias("slot")))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Place every document into one of ``shards`` shards by its ``doc_id``.

    ``grown_shard`` is its shard once one more shard has joined.  ``size`` is
    the text's UTF-8 bytes plus 16 for the record's header; a null text has no
    bytes, also for ``text_crc32``.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(content) + 16).cast("bigint").alias("size"), F.crc32(content).alias("text_crc32"))
    tree = plan_tree(shards)
    return place(docs, tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), add_shard(tree, shards)).alias("grown_shard"))

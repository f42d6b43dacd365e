"""A Merkle tree over a dataset, with a proof for every row.

Each row is hashed to a leaf.  The leaves of a group (a language) are put in
order and every eight neighbours are hashed to a parent, level by level, down to
one subroot; the subroots are joined to one root in the same way.

A superblock is a run of leaves whose subtree fits one task.  The first pass
hashes every superblock to its top node, and the few nodes above are joined
level by level.  Then each superblock's leaves meet the outer nodes they need,
cogrouped, and one task rebuilds the subtree, completes the proofs and folds
each leaf up to the root.  Texts never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polylabel.llm.tables import keep_side, keep_small, read_table

ARITY = 8
LOCAL_LEVELS = 4  # a superblock has ARITY ** LOCAL_LEVELS leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof step: the nodes before and after one's own among those hashed to its parent.
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over fields in order: each ``-`` if null, else its UTF-8 byte count, ``:`` and its value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def number_nodes(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the place (from 0) within ``tree`` by ``order``, and ``n``, the tree's number of rows.

    Rows are sorted over the cluster in ranges, and each range starts where the
    earlier ones end, so a tree of any size is spread over many tasks.
    """
    ranges = keep_small(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("_row", F.monotonically_increasing_id())
                        .withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("tree", "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                          F.sum("_rows").over(tree).alias("n"))
    return ranges.join(keep_side(starts), ["tree", "_range"]).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "n")


def top_of_blocks(leaves: DataFrame, levels: int) -> DataFrame:
    """``tree, at, n, digest``: the top node of every ``ARITY ** levels`` neighbours.

    A tree with one node left is done, so small trees stop at an earlier level.
    """
    size = ARITY ** levels
    node = F.array_sort(F.collect_list(F.struct("at", "digest")))
    blocks = leaves.groupBy("tree", "n", F.floor(F.col("at") / size).alias("block")).agg(node.alias("nodes"))
    digests = F.col("nodes.digest")
    for level in range(levels):
        runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / ARITY).cast("int"))
        parents = F.transform(runs, lambda run: joined_digest(F.slice(digests, run * ARITY + 1, ARITY)))
        blocks = blocks.select("tree", "n", "block", F.when(F.col("n") > ARITY ** level, parents).otherwise(digests).alias("digests"))
        digests = F.col("digests")
    return blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"), digests[0].alias("digest"))


def climb(nodes: DataFrame) -> DataFrame:
    """``tree, at, proof, top``: every node's way up to the last node of its tree."""
    level = nodes = keep_small(nodes)
    ways = nodes.select("tree", "at", F.col("at").alias("_up"), F.array().cast(PROOF).alias("proof"))
    left = nodes.agg(F.max("n")).first()[0] or 1
    nth = (F.col("_up") % ARITY).cast("int")
    joined = lambda first, count: F.array_join(F.slice("_nodes", first, count), "")
    step = F.struct(joined(F.lit(1), nth).alias("before"), joined(nth + 2, F.lit(ARITY)).alias("after"))
    while left > 1:
        runs = level.groupBy("tree", "n", F.floor(F.col("at") / ARITY).alias("_run")).agg(
            F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("_nodes"))
        runs = keep_small(runs.withColumn("digest", F.when(F.col("n") > 1, joined_digest(F.col("_nodes"))).otherwise(F.col("_nodes")[0])))
        ways = (ways.withColumn("_run", F.floor(F.col("_up") / ARITY)).join(runs, ["tree", "_run"])
                .select("tree", "at", F.col("_run").alias("_up"),
                        F.when(F.col("n") > 1, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof")))
        level = runs.select("tree", F.col("_run").alias("at"), F.ceil(F.col("n") / ARITY).alias("n"), "digest")
        left = -(-left // ARITY)
    return keep_small(ways.join(level.select("tree", F.col("digest").alias("top")), "tree").drop("_up"))


def hash_up(digest: str, proof: list[tuple[str, str]]) -> str:
    """The root that a leaf leads to, given its neighbours on the way."""
    for before, after in proof:
        digest = sha256(f"{before}{digest}{after}".encode()).hexdigest()
    return digest


def _finisher(levels: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For one superblock: rebuild its subtree, then prove and fold every leaf."""

    def finish(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("at")
        outside = [(step["before"], step["after"]) for step in outer["proof"][0]]
        root = outer["root"][0]
        tree, left = [list(leaves["digest"])], int(leaves["n"].iloc[0])
        while left > 1 and len(tree) <= levels:
            nodes = tree[-1]
            tree.append([sha256("".join(nodes[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(nodes), ARITY)])
            left = -(-left // ARITY)
        proofs, folded = [], []
        for place, found in enumerate(leaves["found"]):
            proof = []
            for nodes in tree[:-1]:
                first = place - place % ARITY
                proof.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + ARITY])))
                place //= ARITY
            proof += outside
            proofs.append(sha256("".join(before + after for before, after in proof).encode()).hexdigest())
            folded.append(hash_up(found, proof))
        return pd.DataFrame({"id": leaves["id"], "leaf": leaves["digest"], "subroot": outer["subroot"][0], "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    return finish


def prove_rows(rows: DataFrame, levels: int = LOCAL_LEVELS) -> DataFrame:
    """Build the trees over ``id, tree, order, digest, found`` and prove every row.

    ``digest`` is the leaf as recorded and ``found`` the leaf as read back now;
    ``verified`` tells whether ``found`` leads to the root.  Leaves ascend by
    ``order`` (nulls first), equal ones by ``digest``.  Returns ``id, leaf,
    subroot, root, proof_sha256, folded_root, verified``; an empty table has no
    root and gives no rows.
    """
    leaves = keep_small(number_nodes(keep_small(rows), "order", "digest"))
    blocks = climb(top_of_blocks(leaves, levels))
    subroots = blocks.filter(F.col("at") == 0).select(F.lit("all").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    subroots = keep_small(number_nodes(subroots, "group"))
    above = subroots.select("at", F.col("group").alias("tree")).join(
        climb(subroots.select("tree", "at", "n", "digest")).select("at", F.col("proof").alias("_above"), F.col("top").alias("root")), "at")
    outer = blocks.join(above.drop("at"), "tree").select(
        F.col("tree").alias("tree"), F.col("at").alias("block"), F.concat("proof", "_above").alias("proof"), F.col("top").alias("subroot"), "root")
    blocked = leaves.select("tree", F.floor(F.col("at") / ARITY ** levels).alias("block"), "at", "n", "id", "digest", "found")
    return blocked.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        _finisher(levels), "id string, leaf string, subroot string, root string, proof_sha256 string, "
                           "folded_root string, verified boolean")


def prove_documents(docs: DataFrame, found_text: Column, levels: int = LOCAL_LEVELS) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` of every document.

    A subtree per language, ordered by ``doc_id``; null is a language of its own
    and comes first.  ``found_text`` is the text as a reader finds it, which the
    proofs check against the recorded one.  Repeated rows are leaves of their
    own.  Long texts are hashed where they are read.  Other columns are left out.
    """
    recorded = leaf_digest([F.col(name) for name in FIELDS])
    read_back = leaf_digest([found_text if name == "text" else F.col(name) for name in FIELDS])
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                       F.col("doc_id").alias("order"), recorded.alias("digest"),
                       F.when(F.equal_null(found_text, F.col("text")), recorded).otherwise(read_back).alias("found"))
    proved = prove_rows(rows, levels)
    return proved.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), *proved.columns[1:])


def check_altered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove all ``documents`` against a copy in which a third lost their capital letters.

    The documents whose id has a CRC-32 divisible by three are read with A to Z
    in lower case; only those with such letters fail the check.
    """
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    return prove_documents(read_table(spark, tables_dir, "documents"), F.when(altered, lowered).otherwise(F.col("text")))

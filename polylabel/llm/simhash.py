"""Near-duplicates by SimHash, with candidates filtered along a ring of segments.

A fingerprint's 64 bits form a ring of segments.  If two fingerprints differ
in at most ``MAX_BITS`` bits, some start on the ring exists from which the
differences of the first 1, 2, 3, ... segments all stay within a proportional
budget, ``floor(length * MAX_BITS / segments)``.  The budget of the first
segments is zero, so these are an equality key; candidates that meet there
must keep the budgets of the longer chains before all bits are compared.

Equal fingerprints are one node whatever their number.  Keys that many
different fingerprints share are split exactly: two fingerprints at distance
two both lie one bit from a common value, so each lists the values one bit
away and meets its partners there, in rows that grow with the key's members
and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from polylabel.llm.tables import keep_small, read_table, with_free_names

SHINGLE = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 5
PAIRED_MEMBERS = 32
# first bit of each segment, and the end of the last
EDGES = [round(64 * i / SEGMENTS) for i in range(SEGMENTS + 1)]
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingles' hashes have it."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = (map(b" ".join, zip(*(tokens[i:] for i in range(SHINGLE)))) if len(tokens) > SHINGLE
                else [b" ".join(tokens)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(x, SEED) for x in shingles], dtype=">u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes)).tobytes())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(x.as_py()) for x in batch["text"]], dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every document, from its whole text."""
    return docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint")


def _segments(bits: Column, start: int, length: int) -> Column:
    """The bits of ``length`` segments from ``start`` on around the ring, others zero."""
    mask = 0
    for i in range(start, start + length):
        low, high = EDGES[i % SEGMENTS], EDGES[i % SEGMENTS + 1]
        mask |= (1 << high) - (1 << low)
    return bits.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def links(prints: DataFrame) -> DataFrame:
    """Edges ``a, b`` between distinct ``fingerprint`` values that connect all pairs within ``MAX_BITS``."""
    exact = next(n for n in range(1, SEGMENTS + 1) if (n + 1) * MAX_BITS >= SEGMENTS)
    keys = prints.select("fingerprint", F.posexplode(F.array(
        *[_segments(F.col("fingerprint"), i, exact) for i in range(SEGMENTS)])).alias("start", "key"))
    members = keys.groupBy("start", "key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = keep_small(keys.join(members, ["start", "key"]))

    few = shared.filter(F.col("members") <= PAIRED_MEMBERS)
    a, b = (few.select("start", "key", F.col("fingerprint").alias(name)) for name in "ab")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for start in range(SEGMENTS):
        chain = F.col("start") == start
        for length in range(exact + 1, SEGMENTS + 1):
            chain = chain & (F.bit_count(_segments(differing, start, length)) <= length * MAX_BITS // SEGMENTS)
        within = within | chain
    pairs = a.join(b, ["start", "key"]).filter(F.col("a") < F.col("b")).filter(within).select("a", "b")

    one_off = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    crowded = shared.filter(F.col("members") > PAIRED_MEMBERS).select("fingerprint").distinct()
    near = crowded.select("fingerprint", F.explode(F.transform(
        one_off, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("middle"))
    hubs = near.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last"))
    stars = (near.join(hubs.filter("a < last"), "middle").filter(F.col("fingerprint") > F.col("a"))
             .select("a", F.col("fingerprint").alias("b")))
    return pairs.unionByName(stars).distinct()


def connect(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges``: the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to the smallest neighbour.
    """
    edges, size = keep_small(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("m").alias("a"), "b").distinct()
        lowest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = (large.join(lowest, "b").select("m", F.explode(F.array("a", "b")).alias("b"))
                 .filter(F.col("m") < F.col("b")).select(F.col("m").alias("a"), "b").distinct())
        edges = keep_small(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == size:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        size = now


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id, component_print`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``MAX_BITS`` differing bits, ``component_print`` its smallest fingerprint there.  Texts without words have fingerprint zero and
    are linked like any other; repeated rows stay.
    """
    prints = keep_small(with_fingerprints(docs))
    nodes = keep_small(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connect(links(nodes.select("fingerprint")))
    rooted = (nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min(F.struct("first_id", "fingerprint")).alias("first")).select(
        "root", F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("component_print"))
    return prints.join(rooted.join(components, "root").drop("root", "first_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with its own columns (of any name): the one with the smallest ``doc_id``.

    Different texts under one ``doc_id`` both stay, of near-duplicates under one
    ``doc_id`` one stays.  Rows without a ``doc_id`` cannot be named as a copy
    and stay.  Texts without words are near-duplicates of each other, and long
    ones are compared as a whole.  An empty table stays empty.
    """
    return with_free_names(docs, _drop_near_duplicates)


def _drop_near_duplicates(docs: DataFrame) -> DataFrame:
    first = keep_small(near_duplicates(docs.filter("doc_id IS NOT NULL"))
                       .filter("doc_id = component_id AND fingerprint = component_print")
                       .select("doc_id", F.col("fingerprint").alias("_fingerprint")).distinct())

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py()) for x in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)], [*batch.schema.names, "_fingerprint"])

    named = docs.join(first.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)
    schema = StructType([*named.schema.fields, StructField("_fingerprint", LongType())])
    kept = (named.mapInArrow(add_fingerprints, schema).join(first, ["doc_id", "_fingerprint"], "left_semi")
            .dropDuplicates(["doc_id", "_fingerprint"]))
    return kept.select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

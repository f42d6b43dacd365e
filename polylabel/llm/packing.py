"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized, ended with a separator and, only if longer than a
sequence, cut into pieces.  Pieces are packed best-fit decreasing: the longest
first, each into the open sequence with the least room that still takes it,
which a segment tree over remaining room finds in logarithmic time.

Pieces of one length are interchangeable, so the packing needs only their number
per length.  It is worked out for all pieces of the corpus at once from that
small table, as steps that each fill a range of sequences with a range of
pieces; every piece then finds its place by its length and its rank in it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from polylabel.llm.tables import keep_large, keep_side, read_table

SEQUENCE_TOKENS = 1024
SEPARATOR = 2  # the id after every document
BATCH_TOKENS = 1 << 22  # tokens that a task holds before it hands them on

# How byte-level tokenizers of this kind split a text before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_encoder(tokenizer: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE tokenizer, given as the JSON text of its file.

    Such files write each byte as a printable character: bytes that print stand
    for themselves, the others for the characters from U+0100 on.
    """
    spec = json.loads(tokenizer)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(0x100)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class Step(NamedTuple):
    """``pieces`` pieces of one length, from the ``rank``-th on, go ``per_sequence``
    at a time into the sequences from ``sequence`` on, after ``filled`` tokens."""

    length: int
    rank: int
    pieces: int
    sequence: int
    per_sequence: int
    filled: int


class OpenSequences:
    """Ranges of open sequences by remaining room, in a segment tree over the room."""

    def __init__(self, capacity: int):
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)  # ranges below each node

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return ``room, first, count`` of a range with the least room of ``length`` or more."""
        node = self.leaves + length
        while not self.filled[node]:  # go up until a subtree to the right has a range
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:  # and down to its leftmost one
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.ranges[room].pop()


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Step]:
    """Best-fit decreasing for ``counts`` pieces per length.

    A sequence that still takes another piece of the same length is the tightest
    one for it, so one step fills a whole range.  The number of steps depends on
    ``capacity``, not on the number of pieces.
    """
    steps, used, sequences = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = sequences.take_tightest(length)
            room, first, count = found or (capacity, used, -(-left // (capacity // length)))
            used = used if found else used + count
            each = room // length
            pieces = min(left, count * each)
            full, rest = divmod(pieces, each)
            steps.append(Step(length, rank, pieces, first, each, capacity - room))
            sequences.add(room - each * length, first, full)
            sequences.add(room - rest * length, first + full, min(rest, 1))
            sequences.add(room, first + full + min(rest, 1), count - full - min(rest, 1))
            rank, left = rank + pieces, left - pieces
    return steps


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, tokens`` of every document.

    ``tokens`` holds the ids as little-endian 32-bit numbers.  The first piece of
    a long document is the one that may be shorter.  ``_part`` and ``_nth`` number
    the pieces of one length within the task that made them.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer.value)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)

        def made(owners: list, rows: list) -> pa.RecordBatch:
            ids = pa.array([o.as_py() for o in owners], id_type)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary(),
                                                                  pa.int32(), pa.int64()))]
            return pa.RecordBatch.from_arrays([ids, *columns], names)

        for batch in batches:
            id_type, owners, rows, held = batch["doc_id"].type, [], [], 0
            for owner, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                tokens = np.append(ids, SEPARATOR).astype("<u4")
                ends = range(len(tokens) - (len(tokens) - 1) // capacity * capacity, len(tokens) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    length = end - start
                    owners.append(owner)
                    rows.append((piece, start, length, tokens[start:end].tobytes(), part, seen[length]))
                    seen[length] += 1
                    start = end
                held += len(tokens)
                if held >= BATCH_TOKENS:
                    yield made(owners, rows)
                    owners, rows, held = [], [], 0
            if rows:
                yield made(owners, rows)

    names = ["doc_id", "piece", "start", "length", "tokens", "_part", "_nth"]
    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", "piece int", "start bigint",
                        "length bigint", "tokens binary", "_part int", "_nth bigint"])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, tokens, sequence_id, offset`` of every piece.

    Null and empty texts are a separator alone; a very long text fills sequences
    of its own but for its first piece.  Repeated rows are packed one by one; of
    pieces with equal length any may take a place.  An empty table gives no rows.
    Other columns of ``docs`` are left out, whatever their names.
    """
    pieces = keep_large(cut_documents(docs, tokenizer_path, capacity), "token-pieces")
    by_part = keep_side(pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_pieces")))
    counts = by_part.groupBy("length").agg(F.sum("_pieces").alias("pieces")).collect()  # a row per length at most
    steps = plan_packing({row.length: row.pieces for row in counts}, capacity)
    plan = docs.sparkSession.createDataFrame(steps, StructType([StructField(f"_{name}", LongType()) for name in Step._fields]))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = keep_side(by_part.select("_part", "length", F.coalesce(F.sum("_pieces").over(earlier), F.lit(0)).alias("_earlier")))
    ranked = pieces.join(starts, ["_part", "length"]).withColumn("_at", F.col("_earlier") + F.col("_nth"))
    within = F.col("_at") - F.col("_rank")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (within >= 0) & (within < F.col("_pieces")))
            .select("doc_id", "piece", "start", "length", "tokens",
                    (F.col("_sequence") + F.floor(within / F.col("_per_sequence"))).cast("bigint").alias("sequence_id"),
                    (F.col("_filled") + within % F.col("_per_sequence") * F.col("length")).cast("bigint").alias("offset")))


def join_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, tokens, doc_ids``: the packed pieces joined into whole sequences."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", F.hex("tokens").alias("tokens"))))
    return packed.groupBy("sequence_id").agg(pieces.alias("_pieces")).select(
        "sequence_id", F.unhex(F.array_join("_pieces.tokens", "")).alias("tokens"), F.col("_pieces.doc_id").alias("doc_ids"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's pieces, packed into sequences of 1,024 tokens, with a checksum of their ids.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")

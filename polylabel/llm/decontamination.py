"""Finding benchmark items in training documents by BM25 retrieval.

The test items form an inverted index whose postings carry impacts: a term's
BM25 weight in an item, as a share of the item's own total.  Every document is
cut into overlapping passages, and each passage is a query that retrieves all
items above ``THRESHOLD`` by block-max WAND.  Items are grouped into blocks;
the terms' highest impacts in a block bound what any of its items can score,
and only blocks that can reach the threshold are opened.  These bounds are
summed for all passages of a document at once.
An item counts as leaked if the passage repeats enough of its question and of
its answer, word by word and in order.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.llm.tables import keep_large, keep_small, read_table, with_free_names

K1, B = 1.2, 0.75
THRESHOLD = 0.6          # share of an item's own BM25 score
QUESTION_OVERLAP = 0.8   # share of the question's words found in order
ANSWER_OVERLAP = 0.6
SKIPPED = 0.45           # share of an item's score, from its commonest terms, that needs no postings
BLOCK_ITEMS = 2
INDEX_CHARS = 20_000_000  # text of the items in one index; more items make more indexes, with the same scores
_PUNCTUATION = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


class Statistics(NamedTuple):
    """Of all benchmark items together, whichever index they are in."""

    items: int
    words: int                  # of all items
    longest: int                # words of the longest item
    found_in: dict[bytes, int]  # term -> number of items; an index needs its own terms only


Hit = tuple[int, float, float, float]  # position of the item, score, question overlap, answer overlap


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words, split at white space and ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split()


def question_and_answer(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer; an item of one sentence is all question."""
    sentences = [words for part in re.split(r"[.!?\n]+", text or "") if (words := tokens(part))]
    return sum(sentences[:-1], []) or sum(sentences, []), sentences[-1] if len(sentences) > 1 else []


class ItemIndex:
    """Inverted index of test items with an upper bound for each term and block of items."""

    def __init__(self, texts: list[str | None], known: Statistics):
        self.items = [question_and_answer(t) for t in texts]
        counts = [Counter(tokens(t)) for t in texts]
        lengths = [sum(c.values()) for c in counts]
        average = known.words / max(1, known.items) or 1.0
        found_in = known.found_in
        idf = {t: math.log(1 + (known.items - n + 0.5) / (n + 0.5)) for t, n in found_in.items()}
        self.impacts: list[dict[bytes, float]] = []
        bounds: dict[bytes, dict[int, float]] = defaultdict(dict)  # term -> block -> highest impact
        for item, (count, length) in enumerate(zip(counts, lengths)):
            impact = {t: idf[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / average)) for t, n in count.items()}
            own = sum(impact.values())
            self.impacts.append({t: v / own for t, v in impact.items()})
            # a passage that reaches the threshold has at least ``THRESHOLD - SKIPPED`` from the rarer terms
            left_out = 0.0
            for term in sorted(impact, key=lambda t: (-found_in[t], t)):
                left_out += self.impacts[item][term]
                if left_out >= SKIPPED:
                    blocks = bounds[term]
                    blocks[item // BLOCK_ITEMS] = max(blocks.get(item // BLOCK_ITEMS, 0.0), self.impacts[item][term])
        self.rows = {term: row for row, term in enumerate(bounds)}
        self.offsets = np.cumsum([0, *map(len, bounds.values())])
        self.blocks = np.array([b for blocks in bounds.values() for b in blocks], np.int64)
        self.block_max = np.array([v for blocks in bounds.values() for v in blocks.values()])
        self.half = max(32, known.longest)  # passages are two halves long, so that one holds any item whole

    def open_blocks(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Passages, by their first half, and the blocks of items that could reach the threshold there."""
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(rows >= 0)
        begins, n = self.offsets[rows[at]], np.diff(self.offsets)[rows[at]]
        postings = np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())
        width = len(self.items) // BLOCK_ITEMS + 1
        keys = np.repeat(at // self.half, n) * width + self.blocks[postings]
        keys, place = np.unique(np.concatenate([keys, keys - width]), return_inverse=True)
        sums = np.bincount(place, np.tile(self.block_max[postings], 2), minlength=len(keys))
        reached = keys[(sums >= THRESHOLD - SKIPPED - 1e-9) & (keys >= 0)]
        return list(zip((reached // width).tolist(), (reached % width).tolist()))

    def leaks(self, text: str | None) -> list[Hit]:
        """The items that a whole text contains, each once with its best passage."""
        words, best = tokens(text), {}
        for first, block in self.open_blocks(words):
            passage = words[first * self.half:(first + 2) * self.half]
            terms = set(passage)
            for item in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                score = sum(v for t, v in self.impacts[item].items() if t in terms)
                if score < THRESHOLD:
                    continue
                question, answer = (_overlap(part, passage) for part in self.items[item])
                if question >= QUESTION_OVERLAP and answer >= ANSWER_OVERLAP:
                    best[item] = max(best.get(item, (item, 0.0, 0.0, 0.0)), (item, score, question, answer))
        return list(best.values())


def _overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the words that the passage has in the same order (nothing to find: 1)."""
    blocks = SequenceMatcher(None, part, passage, autojunk=False).get_matching_blocks()
    return sum(b.size for b in blocks) / len(part) if part else 1.0


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, term, words``: a row for each distinct term of an item, and one without a term for the item itself."""
    for batch in batches:
        rows = [(part, term, len(words)) for part, text in zip(*(batch[c].to_pylist() for c in ("part", "text")))
                for words in [tokens(text)] for term in [None, *set(words)]]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.binary(), pa.int64()])],
                                         ["part", "term", "words"])


def _indexes(benchmark: DataFrame) -> Iterator[tuple[list[int], object, bool]]:
    """Item ids and a broadcast index for each group of items of bounded text length, and whether there are several.

    If so, an index is given up once the next one is asked for.
    """
    items = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    n = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / INDEX_CHARS)
    if not n:
        return
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n)).cast("int"))
    terms = keep_small(items.select("part", "text").mapInArrow(_item_terms, "part int, term binary, words bigint").groupBy("term").agg(
        F.count(F.lit(1)).alias("items"), F.sum("words").alias("words"), F.max("words").alias("longest"),
        F.collect_set("part").alias("parts")))
    total = terms.filter("term IS NULL").first()
    for i in range(n):
        rows = items.filter(F.col("part") == i).orderBy("item_id", "text").collect()
        own = terms.filter(F.col("term").isNotNull() & F.array_contains("parts", i)).select("term", "items").collect()
        known = Statistics(total["items"], total["words"], total["longest"], {bytes(term): count for term, count in own})
        index = benchmark.sparkSession.sparkContext.broadcast(ItemIndex([r["text"] for r in rows], known))
        yield [r["item_id"] for r in rows], index, n > 1
        if n > 1:
            index.unpersist()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id`` with scores for every benchmark item that a document contains.

    Null and empty texts contain none and empty items are found nowhere; a table
    without rows gives none.  Texts of any length are searched whole, in passages.
    Repeated rows are reported as often as they occur, an item once for each; items
    of equal score are all reported.  Further columns of any name are ignored.
    """
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, index, several in _indexes(benchmark):
        def search(batches, ids=ids, index=index):
            for batch in batches:
                hits = [(doc, ids[item], *rest) for doc, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text")))
                        for item, *rest in index.value.leaks(text)]
                columns = list(zip(*hits)) or [[]] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [
                    "doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        hits = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = found.unionByName(keep_small(hits) if several else hits)
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    return with_free_names(docs, lambda docs: _drop_leaking_documents(docs, benchmark))


def _drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    for _, index, several in _indexes(benchmark):
        def clean(batches, index=index):
            for batch in batches:
                yield batch.filter(pa.array([not index.value.leaks(t) for t in batch["text"].to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
        if several:
            docs = keep_large(docs, "clean-documents")
    return docs


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole text of every document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

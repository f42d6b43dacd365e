"""Toxicity of documents from a learned lexicon, misspellings included.

1. Terms that labelled toxic documents use and clean ones do not form the
   lexicon.  A word counts once for each different word before it, so that
   copies of one document do not make its words look typical.
2. The Levenshtein automata of all terms, walked together along the lexicon's
   trie, become one deterministic automaton over letters.  It finds terms and
   words one edit away in a single pass over each text.
3. Each find is judged in its context: between quotation marks or after a verb
   of reporting it is a quotation, else abuse.
4. A logistic model over the counted kinds of finds gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.llm.automata import SEPARATOR, Automaton, chunks, code_points, determinise
from polylabel.llm.tables import keep_small, read_table

MAX_LEARNED = 12_000     # labelled documents that the lexicon is learned from
MIN_CONTEXTS = 8         # different words before a term in toxic documents
MIN_LIFT = 25.0          # how much likelier a toxic document's word is the term than a clean one's
FUZZY_LETTERS = 5        # terms this long may be misspelled
FOLDS = 5
CONTEXT_CHARS = 60
MOST = 3                 # more finds of one kind say nothing new
KINDS = ("exact", "misspelled", "quoted")
REPORTING = re.compile(
    r"\b(said|says|wrote|called|calling|quoted?|quoting|word|term|insult|sagte|nannte|wort|"
    r"dit|appelé|mot|dijo|llamó|palabra)\b\W*(\w+\W+){0,3}$", re.IGNORECASE)
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’", "'": "'"}

_WORD_CHARS = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


class TermFinder:
    """Finds lexicon terms and words one edit away from them."""

    def __init__(self, terms: list[str], harmless: set[str] = frozenset()):
        self.harmless = harmless
        letters = sorted({c for term in terms for c in term})
        self.symbols = _WORD_CHARS.astype(np.uint8)  # 0: no word character, 1: one that no term has
        self.symbols[[ord(c) for c in letters]] = np.arange(2, 2 + len(letters))
        self.automaton = self._build(terms, {c: i + 2 for i, c in enumerate(letters)})

    @staticmethod
    def _build(terms: list[str], symbol_of: dict[str, int]) -> Automaton:
        children: list[dict[int, int]] = [{}]
        ends: dict[int, bool] = {}
        fuzzy: set[int] = set()  # nodes below which a term may be misspelled
        for term in terms:
            path = [0]
            for c in term:
                path.append(children[path[-1]].setdefault(symbol_of[c], len(children)))
                if path[-1] == len(children):
                    children.append({})
            ends[path[-1]] = True
            if len(term) >= FUZZY_LETTERS:
                fuzzy.update(path)

        def with_skips(states):  # an omitted letter costs an edit
            for node, edits in states:
                yield node, edits
                if not edits and node in fuzzy:
                    yield from ((kid, 1) for kid in children[node].values() if kid in fuzzy)

        reading = (-1, 0)  # in every set of states, so that the next word starts afresh
        start = frozenset([reading, *with_skips([(0, 0)])])

        def after(state, symbol):
            node, edits = state
            if symbol in children[node] and (not edits or children[node][symbol] in fuzzy):
                yield children[node][symbol], edits
            if not edits and node in fuzzy:
                yield node, 1
                yield from ((kid, 1) for kid in children[node].values() if kid in fuzzy)

        def step(state, symbol):
            if not symbol:
                return start
            return [reading] if state == reading else with_skips(after(state, symbol))

        def accept(state):
            node, edits = state
            return 0 if node not in ends or edits and node not in fuzzy else 2 if edits else 1

        return determinise(start, step, accept, len(symbol_of) + 2)

    def finds(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, bool]]:
        """Number of the text, start and end of the word, and whether it is spelled as in the lexicon."""
        for first, group, begins in chunks([(t or "").lower() for t in texts]):
            joined = SEPARATOR.join(group)
            symbols = self.symbols[code_points(joined)]
            ends, masks = self.automaton.scan(symbols)
            closed = np.append(symbols, 0)[ends + 1] == 0 if len(ends) else np.empty(0, bool)
            for end, mask in zip(ends[closed].tolist(), masks[closed].tolist()):
                start = end
                while start and symbols[start - 1]:
                    start -= 1
                if mask & 1 or joined[start:end + 1] not in self.harmless:
                    row = int(np.searchsorted(begins, end, "right")) - 1
                    yield first + row, start - int(begins[row]), end + 1 - int(begins[row]), bool(mask & 1)


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the word stands between quotation marks or shortly after a verb of reporting."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    if any(before.count(a) % 2 == 1 and b in after if a == b else before.rfind(a) > before.rfind(b) and b in after
           for a, b in QUOTES.items()):
        return True
    return bool(REPORTING.search(before))


def _count_finds(finder: TermFinder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            counts = np.zeros((len(texts), len(KINDS)), np.int32)
            lowered: dict[int, str] = {}
            for row, start, end, exact in finder.finds(texts):
                if row not in lowered:
                    lowered = {row: texts[row].lower()}
                counts[row, 2 if is_quoted(lowered[row], start, end) else 0 if exact else 1] += 1
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts.T)], ["doc_id", *KINDS])
    return run


def held_out(doc_id: Column) -> Column:
    """One document in ``FOLDS``, by a checksum of its id, never takes part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learn_terms(docs: DataFrame, labels: DataFrame) -> TermFinder:
    """Learn the lexicon from at most about ``MAX_LEARNED`` labelled documents that are not held out."""
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, MAX_LEARNED / max(1, usable.count()))
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1 << 20)) < int(share * (1 << 20)))
    tokens = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    pairs = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").withColumn("_tokens", tokens)
             .select("toxic", F.explode(F.transform("_tokens", lambda w, i: F.struct(
                 w.alias("word"), F.hash(F.get("_tokens", i - 1)).alias("before")))).alias("_pair"))
             .select("toxic", "_pair.*").filter("word <> ''").distinct())
    used = keep_small(pairs.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    n_toxic, n_clean = used.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return TermFinder([])
    lift = (F.col("toxic") + 0.5) / n_toxic / ((F.col("clean") + 0.5) / n_clean)
    terms = [r[0] for r in used.filter((F.col("toxic") >= MIN_CONTEXTS) & (lift >= MIN_LIFT))
             .orderBy("word").select("word").collect()]  # the documents learned from bound their number
    finder = TermFinder(terms)

    def near_terms(batches):
        for batch in batches:
            words = batch["word"].to_pylist()
            hits = [words[row] for row, _, _, exact in finder.finds(words) if not exact]
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.string())], ["word"])

    # words of clean documents that merely resemble a term; at most a few for each term and letter
    harmless = used.filter("clean > 0").select("word").mapInArrow(near_terms, "word string").collect()
    return TermFinder(terms, {r[0] for r in harmless})


def fit(counts: np.ndarray, toxic: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic model, bias last, by Newton's method."""
    x = np.column_stack([counts, np.ones(len(counts))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (weight * (p - toxic)) + ridge * w
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(w)), gradient)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the counted finds of every document.

    Scores depend on the text alone.  Null and empty texts have no finds and
    get the score of clean documents; repeated rows are scored alike, long texts
    as a whole.  Without any labelled document every score is 0, and an empty table
    gives an empty result.  Further columns of any name are ignored.
    """
    finder = learn_terms(docs, labels)
    found = keep_small(docs.select("doc_id", "text").mapInArrow(
        _count_finds(finder), "doc_id bigint, " + ", ".join(f"{k} int" for k in KINDS)))
    capped = [F.least(F.col(k), F.lit(MOST)) for k in KINDS]
    seen = (found.join(labels.select("doc_id", "toxic"), "doc_id").filter(~held_out(F.col("doc_id")))
            .filter("toxic IS NOT NULL").groupBy(*[c.alias(k) for c, k in zip(capped, KINDS)], "toxic").count()
            .collect())  # at most (MOST + 1) ** 3 kinds of documents, twice
    table = np.array([tuple(r) for r in seen], float).reshape(-1, len(KINDS) + 2)
    *weights, bias = (fit(table[:, :-2], table[:, -2], table[:, -1]).tolist() if len(table)
                      else [*[0.0] * len(KINDS), float("-inf")])
    logit = F.lit(bias)
    for c, w in zip(capped, weights):
        logit = logit + c * F.lit(w)
    return (found.withColumn("score", 1 / (1 + F.exp(-logit)))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), *KINDS))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole text of every document, learned from ``labels.toxic``."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

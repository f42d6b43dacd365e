"""Scoring documents by the pseudo-likelihood of a masked language model.

A small network predicts every word from the two words on either side.  A
document's score is the sum of these conditional log-probabilities.

The output takes up to two steps, so that a large vocabulary stays affordable:
the first chooses one of the commonest words, a class of words or "rare", the
second a word of the class.  A rare word is then spelled letter by letter, so
every word has a probability of its own.

Training covers the whole corpus, cut into shares of documents by their hashes:
in each round every share trains on some of its positions from the same
weights, and the results are averaged by how often each word was trained.  The
rounds together cover every position once.  Shares depend on the documents
alone, so scores do not change with the partitions or the size of the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.llm.tables import keep_small, read_table
from polylabel.llm.word_hashes import letter_pairs, word_hashes

# Tokens: the commonest words, RARE, the words of the classes by falling frequency, and EDGE around texts.
RARE = 63
CLASSES, CLASS_WORDS = 128, 128
IN_CLASSES = RARE + 1
EDGE = IN_CLASSES + CLASSES * CLASS_WORDS
SIDES = (-2, -1, 1, 2)
WIDTH = 32               # the last place of the hidden layer is always one, for the outputs' biases
ROUNDS = 3               # each trains on every third position, from another start
BATCH = 8192
STEPS = 32               # at least so many batches a pass, smaller ones where there are few words
RATE = 0.3
SHARE_WORDS = 1 << 22    # words that are trained together, in one task
AVERAGED = 64            # parts that one task averages at most
# Rows of the weights: tokens as neighbours, a scale for each side, outputs of the first step, words of the classes.
SCALES = EDGE + 1
FIRST = SCALES + len(SIDES)
SECOND = FIRST + IN_CLASSES + CLASSES
ROWS = SECOND + CLASSES * CLASS_WORDS
BLOCK = 1024             # rows that are averaged together


class Vocabulary:
    """Tokens of words by their hashes, how often each occurs, and how rare words are spelled."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, pairs: np.ndarray):
        """``hashes`` by falling ``counts``; ``pairs`` counts each letter after each other one in all words."""
        tokens = np.arange(len(hashes))
        tokens += tokens >= RARE
        self.counts = np.zeros(EDGE, np.int64)
        self.counts[tokens] = counts
        self.counts[RARE] = pairs[ord(" ")].sum() - counts.sum()  # every word begins after a space
        order = np.argsort(hashes)
        self.hashes, self.tokens = hashes[order], tokens[order].astype(np.uint16)
        smoothed = pairs + 0.01
        self.spelling = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).ravel()
        self.spelling[ord(" ") * 257] = 0.0  # between words

    def tokenize(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all words, log-probabilities of the rare ones' spelling (others 0), and where texts begin."""
        hashes, begins = word_hashes(texts)
        tokens = np.full(len(hashes), RARE, np.uint16)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            tokens = np.where(self.hashes[at] == hashes, self.tokens[at], tokens)
        spelled = [np.add.reduceat(self.spelling[pairs], starts) for pairs, starts in letter_pairs(texts) if len(starts)]
        return tokens, np.concatenate([np.empty(0), *spelled]) * (tokens == RARE), begins


def learn_vocabulary(docs: DataFrame) -> Vocabulary:
    """The commonest words of all documents and the letter pairs of all their words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.zeros(1 << 16, np.int64)
        for batch in batches:
            texts = batch["text"].to_pylist()
            hashes, n = np.unique(word_hashes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(n), bool)), pa.array(hashes.view(np.int64)),
                                              pa.array(n)], ["is_word", "key", "n"])
            for pairs, _ in letter_pairs(texts):
                letters += np.bincount(pairs, minlength=1 << 16)
        used = np.flatnonzero(letters)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(used), bool)), pa.array(used), pa.array(letters[used])],
                                         ["is_word", "key", "n"])

    counted = keep_small(docs.select("text").mapInArrow(count, "is_word boolean, key bigint, n bigint")
                         .groupBy("is_word", "key").agg(F.sum("n").alias("n")))
    top = counted.filter("is_word").orderBy(F.desc("n"), "key").limit(EDGE - 1).select("key", "n").toPandas()
    letters = counted.filter("NOT is_word").select("key", "n").toPandas()
    pairs = np.zeros(1 << 16, np.int64)
    pairs[letters["key"].to_numpy(np.int64)] = letters["n"]
    pairs[ord(" ") * 257] = 0
    return Vocabulary(top["key"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), pairs.reshape(256, 256))


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, tokens, spelling``: two bytes for each word of the whole text, and its rare words' log-probability."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, spelled, begins = shared.value.tokenize(batch["text"].to_pylist())
            data, sums = tokens.tobytes(), np.concatenate([[0.0], np.cumsum(spelled)])[begins]
            parts = [data[2 * a:2 * b] for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(parts, pa.binary()), pa.array(np.diff(sums))],
                                             ["doc_id", "tokens", "spelling"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, tokens binary, spelling double")


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens with edges between the texts, and the places of the texts' own tokens."""
    gap = np.full(max(SIDES), EDGE, np.uint16).tobytes()
    joined = np.frombuffer(gap + gap.join(texts) + gap, np.uint16).astype(np.int64)
    return joined, np.flatnonzero(joined != EDGE)


def hidden_layer(weights: np.ndarray, joined: np.ndarray, at: np.ndarray) -> np.ndarray:
    h = np.tanh(sum(weights[joined[at + side]] * weights[SCALES + i] for i, side in enumerate(SIDES)))
    h[:, -1] = 1
    return h


def choices(targets: np.ndarray) -> Iterator[tuple[slice, slice | np.ndarray, np.ndarray]]:
    """The choices that lead to the targets: the weights' rows to choose from, who chooses, and the right ones."""
    classes = ((targets - IN_CLASSES) // CLASS_WORDS).astype(np.int16)  # negative: chosen in the first step
    yield slice(FIRST, SECOND), slice(None), np.where(classes < 0, targets, IN_CLASSES + classes)
    order = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(ends)).tolist():
        who = order[ends[c]:ends[c + 1]]
        begin = SECOND + c * CLASS_WORDS
        yield slice(begin, begin + CLASS_WORDS), who, (targets[who] - IN_CLASSES) % CLASS_WORDS


def log_probabilities(weights: np.ndarray, joined: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of each token at ``at``, given its neighbours."""
    h, found = hidden_layer(weights, joined, at), np.zeros(len(at))
    for rows, who, right in choices(joined[at]):
        logits = h[who] @ weights[rows].T
        logits -= logits.max(axis=1, keepdims=True)
        own = logits[np.arange(len(right)), right]
        found[who] += own - np.log(np.exp(logits, out=logits).sum(axis=1))
    return found


def train(weights: np.ndarray, joined: np.ndarray, at: np.ndarray, moments: np.ndarray, seen: np.ndarray) -> None:
    """One pass over the positions ``at`` with step sizes scaled by each row's past gradients, in place."""
    def step(rows: slice | np.ndarray, gradient: np.ndarray, n: int | np.ndarray) -> None:
        moments[rows] += np.einsum("ij,ij->i", gradient, gradient) / WIDTH
        weights[rows] -= gradient * (RATE / np.sqrt(moments[rows]))[:, None]
        seen[rows] += n

    size = min(BATCH, len(at) // STEPS + 1)
    for i in range(0, len(at), size):
        places = at[i:i + size]
        h = hidden_layer(weights, joined, places)
        back = np.zeros_like(h)
        for rows, who, right in choices(joined[places]):
            inputs = h[who]
            errors = inputs @ weights[rows].T
            errors -= errors.max(axis=1, keepdims=True)
            np.exp(errors, out=errors)
            errors /= errors.sum(axis=1, keepdims=True)
            errors[np.arange(len(right)), right] -= 1
            back[who] += errors @ weights[rows]
            step(rows, errors.T @ inputs, len(right))
        back *= 1 - h * h  # zero in the last place
        near = np.concatenate([joined[places + side] for side in SIDES])
        order = np.argsort(near.astype(np.uint16), kind="stable")
        tokens = near[order]
        first = np.flatnonzero(np.diff(tokens, prepend=-1))
        parts = np.concatenate([back * scale for scale in weights[SCALES:FIRST]])
        scales = np.einsum("ij,kij->kj", back, weights[near].reshape(len(SIDES), -1, WIDTH))
        step(tokens[first], np.add.reduceat(parts[order], first), np.diff(first, append=len(tokens)))
        step(slice(SCALES, FIRST), scales, len(places))


def start_weights(counts: np.ndarray) -> np.ndarray:
    """Small random inputs, and outputs that give every token its frequency whatever its neighbours."""
    weights = np.zeros((ROWS, WIDTH), np.float32)
    rng = np.random.default_rng(7)
    weights[:SCALES] = rng.standard_normal((SCALES, WIDTH)) * 0.1
    weights[SCALES:FIRST] = rng.standard_normal((len(SIDES), WIDTH))
    in_classes = counts[IN_CLASSES:]
    outputs = np.concatenate([counts[:IN_CLASSES], in_classes.reshape(CLASSES, -1).sum(axis=1), in_classes])
    weights[FIRST:, -1] = np.log(np.maximum(outputs, 0.01) / max(1, counts.sum()))
    return weights


def _average(parts: pa.Table) -> pa.Table:
    """One block's mean change of each row over several parts, by how often each part trained it."""
    parts = parts.sort_by("part")
    total, seen = np.zeros((BLOCK, WIDTH)), np.zeros(BLOCK, np.int64)
    for rows, n, change in zip(*(parts[c].to_pylist() for c in ("rows", "seen", "change"))):
        rows, n = np.frombuffer(rows, np.int64), np.frombuffer(n, np.int64)
        total[rows] += np.frombuffer(change, np.float32).reshape(-1, WIDTH) * n[:, None]
        seen[rows] += n
    rows = np.flatnonzero(seen)
    mean = (total[rows] / seen[rows, None]).astype(np.float32)
    return pa.table([parts["block"][:1], pa.array([parts["part"][0].as_py() // AVERAGED]),
                     *[pa.array([a.tobytes()], pa.binary()) for a in (rows, seen[rows], mean)]], names=CHANGES)


CHANGES = ["block", "part", "rows", "seen", "change"]
CHANGES_SCHEMA = "block bigint, part bigint, rows binary, seen binary, change binary"


def cut_into_shares(tokenized: DataFrame) -> DataFrame:
    """Tokenized documents in partitions of about ``SHARE_WORDS`` words each, chosen and ordered by their content."""
    n_words = (tokenized.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0) // 2
    shares = n_words // SHARE_WORDS + 1
    content = F.xxhash64("doc_id", "tokens")
    return keep_small(tokenized.repartitionById(shares, F.pmod(content, F.lit(shares)).cast("int"))
                      .sortWithinPartitions(content, "doc_id", "tokens"))


def fit(shares: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Train on all positions of all documents by averaging what the partitions of ``shares`` learn, ``ROUNDS`` times."""
    context = shares.sparkSession.sparkContext
    weights = start_weights(counts)
    for turn in range(ROUNDS):
        shared = context.broadcast(weights)

        def learn(batches, turn=turn, shared=shared):
            joined, at = _windows([text for batch in batches for text in batch["tokens"].to_pylist()])
            own, moments, seen = shared.value.copy(), np.ones(ROWS, np.float32), np.zeros(ROWS, np.int64)
            train(own, joined, at[turn::ROUNDS], moments, seen)
            for block in range(0, ROWS, BLOCK):
                rows = np.flatnonzero(seen[block:block + BLOCK])
                if len(rows):
                    change = own[block + rows] - shared.value[block + rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([TaskContext.get().partitionId()]),
                         *[pa.array([a.tobytes()], pa.binary()) for a in (rows, seen[block + rows], change)]], CHANGES)

        learned, parts = shares.select("tokens").mapInArrow(learn, CHANGES_SCHEMA), shares.rdd.getNumPartitions()
        while True:
            learned = learned.groupBy("block", F.floor(F.col("part") / AVERAGED)).applyInArrow(_average, CHANGES_SCHEMA)
            parts = -(-parts // AVERAGED)
            if parts == 1:
                break
        weights = weights.copy()
        for block, rows, change in learned.select("block", "rows", "change").collect():  # as large as the weights
            weights[block + np.frombuffer(rows, np.int64)] += np.frombuffer(change, np.float32).reshape(-1, WIDTH)
    return weights


def score_likelihood(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, mean_log_likelihood`` of every document.

    Null and empty texts have no tokens, likelihood 0 and a null mean; repeated
    rows are scored alike, long texts as a whole.  An empty table gives no rows.
    Other columns are left out.
    """
    vocabulary = learn_vocabulary(docs)
    tokenized = cut_into_shares(keep_small(tokenize(docs, vocabulary)))
    model = docs.sparkSession.sparkContext.broadcast(fit(tokenized, vocabulary.counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["tokens"].to_pylist()
            joined, at = _windows(texts)
            values = np.concatenate([np.empty(0), *[log_probabilities(model.value, joined, at[i:i + BATCH])
                                                    for i in range(0, len(at), BATCH)]])
            lengths = np.array([len(t) // 2 for t in texts], np.int64)
            owner = np.repeat(np.arange(len(texts)), lengths)
            sums = np.bincount(owner, values, minlength=len(texts)) + batch["spelling"].to_numpy()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths), pa.array(sums)],
                                             ["doc_id", "n_tokens", "log_likelihood"])

    scored = tokenized.mapInArrow(score, "doc_id bigint, n_tokens bigint, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of the whole text of every document under a model trained on all of them."""
    return score_likelihood(read_table(spark, tables_dir, "documents"))

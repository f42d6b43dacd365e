"""Token counts of a unigram tokenizer without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming carries the best score and its number of pieces
forward.  Of equal scores the piece that begins first wins, as in the tokenizer
libraries.  No piece continues past a word, so words are counted one by one and
frequent words only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from polylabel.llm.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000

# How a text may be cut into parts, finest first, and what a piece across a cut would contain.
LETTER = r"[^\W\d_]"
PARTS = (
    (rf"{SPACE}*{LETTER}+|{SPACE}*[^{SPACE}]{LETTER}*|{SPACE}+", rf"{LETTER}(?!{LETTER})(?s:.)|[^{SPACE}](?!{LETTER})(?s:.)"),
    (rf"{SPACE}*{LETTER}+|{SPACE}*(?:(?!{LETTER})[^{SPACE}])+{LETTER}*|{SPACE}+", rf"{LETTER}(?!{LETTER})(?s:.)|[^{SPACE}]{SPACE}"),
    (rf"{SPACE}*[^{SPACE}]+|{SPACE}+", rf"[^{SPACE}]{SPACE}"),
    (r"(?s:.+)", r"(?!)"),
)


def load_pieces(model_path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class TokenCounter:
    """Counts the tokens of texts; a character that no piece covers counts one token for each UTF-8 byte."""

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.singles = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        # a text may be cut where no piece crosses: before spaces, and where letters end
        self.parts = next(re.compile(parts) for parts, crossed in PARTS if not any(map(re.compile(crossed).search, pieces)))
        self.count_part = lru_cache(CACHED_WORDS)(self._count)

    def _count(self, part: str) -> int:
        if not self.singles.issuperset(part):
            return self._count_with_unknown(part)
        best, pieces = [0.0], [0]  # up to each character
        for end, (length, score) in self.automaton.iter(part):  # of pieces with one end, the longest first
            begin = end + 1 - length
            score += best[begin]
            if end + 1 == len(best):
                best.append(score)
                pieces.append(pieces[begin] + 1)
            elif score > best[-1]:
                best[-1], pieces[-1] = score, pieces[begin] + 1
        return pieces[-1]

    def _count_with_unknown(self, part: str) -> int:
        best, pieces = [0.0], [0]
        matches = self.automaton.iter(part)
        end, value = next(matches, (len(part), None))
        for at, character in enumerate(part):
            top, count = None, 0
            while end == at:
                length, score = value
                score += best[at + 1 - length]
                if top is None or score > top:
                    top, count = score, pieces[at + 1 - length] + 1
                end, value = next(matches, (len(part), None))
            if character not in self.singles:
                score = best[at] + self.unknown
                if top is None or score > top:
                    top, count = score, pieces[at] + len(character.encode("utf-8", "surrogatepass"))
            best.append(top)
            pieces.append(count)
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, with the space that tokenizers put before it (null and empty: none)."""
        return sum(map(self.count_part, self.parts.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id, n_tokens`` of every document.

    Null and empty texts have 0 tokens, and long texts are counted whole.  Of
    several best cuts the tokenizer's own counts.  Repeated rows are counted alike,
    further columns of any name are ignored, and an empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary.value)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")


def count_document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens in every document; the model file defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), load_pieces(path))

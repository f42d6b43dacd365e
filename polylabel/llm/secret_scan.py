"""Finding secrets in texts with all rules combined in one automaton.

Every rule is a prefix followed by a run of allowed characters.  The rules'
expressions become one minimal deterministic automaton, and a single pass over
the texts finds every place where a prefix ends and its run begins.  From there
the prefix's own automaton reads backwards to the start of the match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from polylabel.llm.automata import ASCII_SYMBOLS, SEPARATOR, Automaton, chunks, code_points, compile_rules
from polylabel.llm.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``prefix`` and a run of ``allowed`` characters; runs shorter than ``least`` are dropped.

    No character after a match's start may leave open where its run begins.
    The automaton stops after ``scanned`` characters of the run: every counted one
    multiplies its states, so only a rule without a prefix counts them all.
    """

    kind: str
    prefix: str
    allowed: str
    least: int
    ignore_case: bool = False
    scanned: int = 1


BASE_RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8,
         ignore_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32, scanned=32),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "[-]", 5),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 10),
)
RULES = BASE_RULES + MORE_RULES

Span = tuple[int, int, int]  # start, number of the rule, end


@cache
def automaton() -> Automaton:
    """The automaton of all rules, built once in each Python process."""
    return compile_rules([f"{r.prefix}{r.allowed}{{{r.scanned}}}" for r in RULES], [r.ignore_case for r in RULES])


@cache
def rule_parts(rule: Rule) -> tuple[Automaton, np.ndarray]:
    """A rule's prefix as an automaton that reads backwards, and which symbols its run allows."""
    run = compile_rules([rule.allowed], [rule.ignore_case], backwards=True)
    return compile_rules([rule.prefix], [rule.ignore_case], backwards=True), run.accepts[run.table[0]] > 0


def run_end(symbols: np.ndarray, first: int, allowed: np.ndarray) -> int:
    """Where the run of allowed symbols that begins at ``first`` ends."""
    width = 64
    while True:
        others = np.flatnonzero(~allowed[symbols[first:first + width]])
        if len(others):
            return first + int(others[0])
        if first + width >= len(symbols):
            return len(symbols)
        width *= 4


def rule_spans(number: int, symbols: np.ndarray, hits: np.ndarray) -> Iterator[Span]:
    """Leftmost spans of one rule that do not overlap; one that is too short still uses up its text.

    ``hits`` has the positions at which the automaton of all rules reports this one.
    """
    rule = RULES[number]
    prefix, allowed = rule_parts(rule)
    firsts, at, done = hits + 1 - rule.scanned, 0, 0
    while at < len(firsts):
        first = int(firsts[at])
        start = prefix.farthest_start(symbols, first, done)
        if start is None:  # it begins within the last match
            at += 1
            continue
        done = run_end(symbols, first, allowed)
        if done - first >= rule.least:
            yield start, number, done
        at = int(np.searchsorted(firsts, done))


def find_secrets(texts: list[str | None]) -> list[list[Span]]:
    """Spans of every text in code points, ordered by start and rule (null: none)."""
    found: list[list[Span]] = []
    for _, group, begins in chunks(texts):
        symbols = np.minimum(code_points(SEPARATOR.join(group)), ASCII_SYMBOLS - 1).astype(np.uint8)
        positions, masks = automaton().scan(symbols)
        spans = sorted(span for i in range(len(RULES)) for span in rule_spans(i, symbols, positions[masks >> i & 1 > 0]))
        rows = np.searchsorted(begins, [start for start, _, _ in spans], "right") - 1
        found += [[] for _ in group]
        for (start, i, end), row in zip(spans, rows.tolist()):
            begin = int(begins[row])
            found[row - len(group)].append((start - begin, i, end - begin))
    return found


def _written(found: list[Span]) -> str:
    return ",".join(f"{RULES[i].kind}:{start}:{end}" for start, i, end in found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = find_secrets(batch["text"].to_pylist())
        base = [[s for s in x if s[1] < len(BASE_RULES)] for x in found]
        counts = [pa.array([sum(s[1] == i for s in x) for x in base], pa.int64()) for i in range(len(BASE_RULES))]
        digests = pa.array([hashlib.sha256(_written(x).encode()).hexdigest() for x in base], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *counts, digests, pa.array(map(_written, found), pa.string())],
            ["doc_id", *[f"n_{r.kind}" for r in BASE_RULES], "base_sha256", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets by base rule, a digest of the base spans, and all spans.

    Null and empty texts have none.  Texts of any length are scanned whole, a few
    million characters at a time unless a single one is longer.  Repeated rows are
    scanned alike, further columns of any name are ignored, and an empty table gives
    an empty result.
    """
    counts = ", ".join(f"n_{r.kind} bigint" for r in BASE_RULES)
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))

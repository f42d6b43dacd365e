"""Deterministic automata as transition arrays, run over many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op
from re import _parser as regex_parser

import numpy as np

LANES = 8192
CHUNK_CHARS = 4_000_000
SEPARATOR = "\0"


@dataclass(frozen=True)
class Automaton:
    """``table[state, symbol]`` is the next state, ``accepts[state]`` a bit mask; state 0 is the start."""

    table: np.ndarray
    accepts: np.ndarray

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose symbol leads to an accepting state, in order, with the masks.

        Some symbols lead to the start from every state.  The text is cut after
        such symbols into many lanes that advance together, one symbol a step.
        """
        resets = np.flatnonzero((self.table == 0).all(axis=0)[symbols]) + 1
        wanted = np.arange(1, LANES) * (len(symbols) // LANES + 1)
        found = np.searchsorted(resets, wanted)
        starts = np.unique(np.concatenate([[0], resets[found[found < len(resets)]]]))
        lengths = np.diff(starts, append=len(symbols))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
        width = self.table.shape[1]
        table, at, states, hits = self.table.ravel(), starts.copy(), np.zeros(len(starts), self.table.dtype), []
        for n in running:
            states, at = states[:n], at[:n]
            states = table[states * width + symbols[at]]
            masks = self.accepts[states]
            if masks.any():
                hit = np.flatnonzero(masks)
                hits.append((at[hit], masks[hit]))
            at += 1
        if not hits:
            return np.empty(0, np.int64), np.empty(0, self.accepts.dtype)
        positions, masks = (np.concatenate(x) for x in zip(*hits))
        in_order = np.argsort(positions)
        return positions[in_order], masks[in_order]

    @cached_property
    def dead(self) -> np.ndarray:
        """States that no symbol leaves and that accept nothing."""
        return (self.table == np.arange(len(self.table))[:, None]).all(axis=1) & (self.accepts == 0)

    def farthest_start(self, symbols: np.ndarray, end: int, least: int) -> int | None:
        """Read ``symbols`` backwards from ``end`` down to ``least``: the last position that leads to an accepting state."""
        state, found = 0, end if self.accepts[0] else None
        for at in range(end - 1, least - 1, -1):
            state = self.table[state, symbols[at]]
            if self.dead[state]:
                break
            if self.accepts[state]:
                found = at
        return found


def determinise(start: frozenset, step: Callable[[Hashable, int], Iterable[Hashable]],
                accept: Callable[[Hashable], int], n_symbols: int) -> Automaton:
    """Subset construction over ``n_symbols`` symbols, then minimisation."""
    numbers, subsets, table = {start: 0}, [start], []
    for subset in subsets:
        row = []
        for symbol in range(n_symbols):
            after = frozenset(t for s in subset for t in step(s, symbol))
            if after not in numbers:
                numbers[after] = len(subsets)
                subsets.append(after)
            row.append(numbers[after])
        table.append(row)
    masks = [0] * len(subsets)
    for i, subset in enumerate(subsets):
        for state in subset:
            masks[i] |= accept(state)
    return minimise(np.array(table, np.int32), np.array(masks, np.int32))


def minimise(table: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no input tells apart, by refining classes until none splits."""
    _, groups = np.unique(accepts, return_inverse=True)
    while True:
        rows = np.column_stack([groups, groups[table]])
        _, first, refined = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        if len(first) == groups.max() + 1:
            break
        groups = refined.ravel()
    names = np.argsort(np.argsort(first))  # numbered by first appearance, so that the start stays 0
    groups, first = names[refined.ravel()], np.sort(first)
    return Automaton(groups[table[first]].astype(np.int32), accepts[first])


ASCII_SYMBOLS = 129  # the last one stands for all other characters


def compile_rules(patterns: Sequence[str], ignore_case: Sequence[bool], backwards: bool = False) -> Automaton:
    """One automaton that finds every end of a match of every pattern; pattern ``i`` sets bit ``i``.

    Patterns may use literals, character sets, groups, alternatives and repeats.
    With ``backwards`` the automaton reads a match from its end, where it must begin.
    """
    moves: list[list[tuple[frozenset[int], int]]] = [[]]
    jumps: list[list[int]] = [[]]
    ends: dict[int, int] = {}

    def state() -> int:
        moves.append([])
        jumps.append([])
        return len(moves) - 1

    def charset(kind, value, fold: bool) -> frozenset[int]:
        if kind is op.IN:
            return frozenset().union(*[charset(k, v, fold) for k, v in value])
        codes = range(value[0], value[1] + 1) if kind is op.RANGE else [value] if kind is op.LITERAL else None
        if codes is None:
            raise ValueError(f"unsupported in a rule: {kind}")
        return frozenset(ord(x) for c in codes for x in ({chr(c).lower(), chr(c).upper()} if fold else {chr(c)}))

    def add(items, at: int, fold: bool) -> int:
        for kind, value in reversed(list(items)) if backwards else items:
            if kind is op.SUBPATTERN:
                at = add(value[3], at, fold)
            elif kind is op.BRANCH:
                end = state()
                for branch in value[1]:
                    jumps[add(branch, at, fold)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    at = add(body, at, fold)
                end = state()
                jumps[at].append(end)
                if most is op.MAXREPEAT:
                    jumps[add(body, end, fold)].append(end)
                else:
                    for _ in range(most - least):
                        at = add(body, at, fold)
                        jumps[at].append(end)
                at = end
            else:
                after = state()
                moves[at].append((charset(kind, value, fold), after))
                at = after
        return at

    for i, (pattern, fold) in enumerate(zip(patterns, ignore_case)):
        begin = state()
        jumps[0].append(begin)
        ends[add(regex_parser.parse(pattern), begin, fold)] = 1 << i

    def closure(s: int, seen: set[int]) -> set[int]:
        if s not in seen:
            seen.add(s)
            for t in jumps[s]:
                closure(t, seen)
        return seen

    reach = [frozenset(closure(s, set())) for s in range(len(moves))]
    # characters that no set tells apart share one column until the end
    charsets = sorted({tuple(sorted(codes)) for edges in moves for codes, _ in edges})
    kinds = [tuple(symbol in codes for codes in map(frozenset, charsets)) for symbol in range(ASCII_SYMBOLS)]
    alike = {kind: symbol for symbol, kind in enumerate(kinds)}
    columns = list(alike.values())

    def step(s: int, column: int) -> Iterable[int]:
        if s == 0 and not backwards:  # a match may begin anywhere
            yield from reach[0]
        for codes, after in moves[s]:
            if columns[column] in codes:
                yield from reach[after]

    small = determinise(reach[0], step, lambda s: ends.get(s, 0), len(columns))
    return Automaton(small.table[:, [columns.index(alike[kind]) for kind in kinds]], small.accepts)


def code_points(text: str) -> np.ndarray:
    """The text's code points as an array."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Whole texts in groups of bounded length: index of the first, the texts, and where each begins once joined."""
    first, group, total = 0, [], 0
    for i, text in enumerate(texts):
        if group and total + len(text or "") > CHUNK_CHARS:
            yield first, group, np.cumsum([0, *[len(t) + 1 for t in group]])
            first, group, total = i, [], 0
        group.append(text or "")
        total += len(text or "") + 1
    if group:
        yield first, group, np.cumsum([0, *[len(t) + 1 for t in group]])

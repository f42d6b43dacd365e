"""Packed sequences against best-fit decreasing piece by piece and the tokenizer library's ids."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from polylabel.llm import packing

SCHEMA = "doc_id bigint, text string, length string, _part string"


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, r in enumerate(room) if r >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(capacity - length)
    return sorted(room)


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_packing_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 50, 64])
    lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 4)])) for _ in range(rng.randint(0, 200))]
    content: dict[int, list[tuple[int, int]]] = {}
    for step in packing.plan_packing(dict(Counter(lengths)), capacity):
        for k in range(step.pieces):
            place = step.filled + k % step.per_sequence * step.length
            content.setdefault(step.sequence + k // step.per_sequence, []).append((place, step.length))
    room = []
    for pieces in content.values():
        end = 0
        for place, length in sorted(pieces):
            assert place == end
            end += length
        room.append(capacity - end)
    assert sorted(room) == best_fit_decreasing(lengths, capacity)
    assert sorted(n for pieces in content.values() for _, n in pieces) == sorted(lengths)


def test_sequences_hold_every_documents_tokens(spark):
    rng = random.Random(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts: prose, odd characters, long runs and the name of a special token.
    texts = ["".join(rng.choices("abcdef éß,.\n'", k=rng.randint(0, 300))) for _ in range(120)]
    texts += [None, "", "  \n\t ", "日本語 🎉 don't", "a<|endoftext|>b", "word " * 3000, " " * 5000, "z" * 9000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(6)
    capacity = 64
    packed = packing.pack(docs, path, capacity).collect()

    library = Tokenizer.from_file(path)
    lengths = []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR]
        own = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(r.tokens for r in own) == np.array(ids, "<u4").tobytes()
        assert [r.piece for r in own] == list(range(-(-len(ids) // capacity)))
        assert all(r.length == capacity for r in own[1:]) and own[0].start == 0
        assert all(b.start == a.start + a.length for a, b in zip(own, own[1:]))
        lengths += [r.length for r in own]
    used: dict[int, list] = {}
    for row in packed:
        used.setdefault(row.sequence_id, []).append(row)
    for pieces in used.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    assert sorted(capacity - sum(r.length for r in p) for p in used.values()) == best_fit_decreasing(lengths, capacity)

    joined = packing.join_sequences(spark.createDataFrame(packed)).collect()
    assert {r.sequence_id: bytes(r.tokens) for r in joined} == {
        s: b"".join(r.tokens for r in pieces) for s, pieces in used.items()}


def test_an_empty_table_packs_into_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack(spark.createDataFrame([], SCHEMA), path).count() == 0

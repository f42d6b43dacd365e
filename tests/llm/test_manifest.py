"""Dataset proofs against a Merkle tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from polylabel.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def reduce_with_proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for first in runs:
            run = nodes[first:first + 8]
            for k in range(len(run)):
                for i in members[first + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1:])))
        members = [sum(members[first:first + 8], []) for first in runs]
        nodes = [digest(*nodes[first:first + 8]) for first in runs]
    return nodes[0], proofs


SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, digest string"


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a large language, a small one, a single leaf, nulls, a repeated row and a long text."""
    langs = ["en"] * 150 + ["de"] * 9 + ["日本"] + [None] * 3
    found = [((i * 7919) % 10_007, ["web", None][i % 4 == 0], lang, i, f"Text {i}\n") for i, lang in enumerate(langs)]
    return [*found, found[0], (None, None, "en", None, None), (-5, "web", "en", 0, ""), (20_000, "web", "de", 1, "Long" * 100_000)]


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs_match_a_plain_tree(spark, rows, levels):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    altered = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.prove_documents(docs, altered, levels).collect()

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    inner, subroots = {}, []
    for lang in order:
        leaves = sorted(((r[0] is not None, r[0] or 0, leaf(*r), r) for r in groups[lang]), key=lambda x: x[:3])
        subroot, proofs = reduce_with_proofs([x[2] for x in leaves])
        subroots.append(subroot)
        inner[lang] = list(zip(leaves, proofs))
    root, outer = reduce_with_proofs(subroots)
    expected = []
    for lang, subroot, above in zip(order, subroots, outer):
        for (_, _, own, row), proof in inner[lang]:
            proof = proof + above
            changed = row[0] is not None and row[0] % 2 == 0 and row[4] is not None
            folded = leaf(*row[:4], row[4].lower()) if changed else own
            for before, after in proof:
                folded = digest(before, folded, after)
            expected.append((row[0], own, subroot, root, digest(*[b + a for b, a in proof]), folded, folded == root))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert 0 < sum(r.verified for r in found) < len(found)


def test_one_row_is_its_own_root_and_an_empty_table_has_none(spark, rows):
    one = spark.createDataFrame([(*rows[0], "x", "y")], SCHEMA)
    (row,) = manifest.prove_documents(one, F.col("text")).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(*rows[0])
    assert row.proof_sha256 == digest("") and row.verified
    assert manifest.prove_documents(one.limit(0), F.col("text")).count() == 0

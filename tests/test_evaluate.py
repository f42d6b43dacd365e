"""Scoring modes, metrics, entity differences and report lines on a hand case
with three views and labels A (0) and B (1)."""

from __future__ import annotations

import pytest

from polylabel.operators import evaluate

LABELS = [(0, "A"), (1, "B")]
# Made-up scores of five entities; entity: (expected A, expected B, score A, score B)
CASES = {
    "e1": (1, 0, 1.0, 0.0),
    "e2": (1, 1, 0.0, 1.0),
    "e3": (0, 1, 1.0, 1.0),
    "e4": (1, 0, 1 / 3, 2 / 3),
    "e5": (0, 1, 1.0, 0.0),
}


def scores(spark):
    rows = []
    for e, (xa, xb, sa, sb) in CASES.items():
        rows += [(e, 0, xa, sa), (e, 1, xb, sb)]
    return spark.createDataFrame(rows, "entity_id string, label_idx bigint, expected int, score double")


def _table(spark, scoring, legacy=False):
    s = evaluate.summarize(evaluate.error_flags(scores(spark), scoring), LABELS, legacy_right=legacy)
    return {r["label"]: r for r in s.collect()}


def test_lenient_scoring(spark):
    t = _table(spark, "lenient")
    assert (t["A"]["fp"], t["A"]["fn"], t["A"]["n_wrong"], t["A"]["n_right"]) == (2, 1, 3, 2)
    assert (t["B"]["fp"], t["B"]["fn"], t["B"]["n_wrong"], t["B"]["n_right"]) == (0, 1, 1, 4)
    tot = t["Total"]
    assert (tot["fp"], tot["fn"], tot["n_wrong"], tot["n_right"], tot["n_exact"]) == (2, 2, 4, 6, 2)
    assert tot["wrong_rate"] == pytest.approx(4 / 10)
    assert t["A"]["n_exact"] is None


def test_majority_scoring(spark):
    t = _table(spark, "majority")
    assert (t["A"]["fp"], t["A"]["fn"], t["A"]["n_right"]) == (2, 2, 1)
    assert (t["B"]["fp"], t["B"]["fn"], t["B"]["n_right"]) == (1, 1, 3)
    assert (t["Total"]["fp"], t["Total"]["fn"], t["Total"]["n_right"], t["Total"]["n_exact"]) == (3, 3, 4, 1)


def test_legacy_right_counts(spark):
    t = _table(spark, "lenient", legacy=True)
    assert (t["A"]["n_right"], t["B"]["n_right"], t["Total"]["n_right"]) == (3, 3, 6)


def test_entity_diff(spark):
    got = {r["entity_id"]: (r["correct"], r["missed"], r["extra"]) for r in
           evaluate.entity_diff(scores(spark), LABELS).collect()}
    assert got == {
        "e1": ("A", "", ""), "e2": ("B", "A", ""), "e3": ("B", "", "A"), "e4": ("", "A", "B"), "e5": ("", "B", "A"),
    }


def test_empty_test_set_gives_null_rates(spark):
    empty = scores(spark).filter("false")
    s = {r["label"]: r for r in evaluate.summarize(evaluate.error_flags(empty), LABELS).collect()}
    assert set(s) == {"A", "B", "Total"}
    assert s["A"]["fp"] == 0 and s["A"]["fp_rate"] is None and s["Total"]["exact_rate"] is None


def test_votes_of_three_views_are_averaged(spark):
    # Made-up votes: t1 is in three views, t2 in two.
    votes = [("t1", v, 0, x) for v, x in zip(("plot", "keywords", "actors"), (1, 0, 1))]
    votes += [("t1", v, 1, 0) for v in ("plot", "keywords", "actors")] + [("t2", "plot", 0, 1), ("t2", "actors", 0, 0)]
    labels = spark.createDataFrame([("t1", [1]), ("t2", [0]), ("t3", [0])], "entity_id string, labels array<bigint>")
    votes = spark.createDataFrame(votes, "entity_id string, view string, label_idx bigint, vote int")
    found = {(r.entity_id, r.label_idx): (r.expected, r.score) for r in evaluate.average_votes(votes, labels).collect()}
    assert found == {("t1", 0): (0, 2 / 3), ("t1", 1): (1, 0.0), ("t2", 0): (1, 0.5)}
    sets = evaluate.combine_views(votes, labels, ["plot", "plot+actors"]).filter("label_idx = 0 AND entity_id = 't1'")
    assert {r.view_set: r.score for r in sets.collect()} == {"plot": 1.0, "plot+actors": 1.0}


def test_folds_are_pooled(spark):
    folds = [("A", 4, 4, 1, 1, None, 0.5, None), ("A", 2, 2, 1, 1, None, 1.0, None), ("A", 0, 0, 0, 0, None, None, None),
             ("Total", 4, 8, 2, 0, 3, 0.25, 0.75), ("Total", 0, 0, 0, 0, 0, None, None)]
    summary = spark.createDataFrame(folds, "label string, n_test bigint, denominator bigint, fp bigint, fn bigint, "
                                           "n_exact bigint, wrong_rate double, exact_rate double")
    found = {r.label: tuple(r)[1:] for r in evaluate.pooled_folds(summary).collect()}
    assert found["A"] == (6, 2, 2, 4 / 6, pytest.approx(0.125 ** 0.5), None, None, None)
    assert found["Total"] == (4, 2, 0, 0.25, None, 3, 0.75, None)

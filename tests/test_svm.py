"""The gradient recurrence against hand-computed weights."""

from __future__ import annotations

import pytest

from polylabel.operators import svm

# Four training rows over three buckets; label 7 marks the positive rows.
ROWS = [
    ("e1", [2.0, 0.0, 1.0], True),
    ("e2", [0.0, 1.0, 1.0], False),
    ("e3", [1.0, 1.0, 0.0], True),
    ("e4", [0.0, 2.0, 0.0], False),
]

EXPECTED = {
    1: [0.75, -0.5, 0.0],
    2: [0.921473394, -0.496464466, -0.176776695],
    3: [1.060490833, -0.782273262, -0.320093642],
    10: [1.624932453, -0.620561864, -0.597869153],
}


def _inputs(spark):
    feats = [("v", e, b, x) for e, xs, _ in ROWS for b, x in enumerate(xs) if x != 0.0]
    train = [(e, [7] if pos else []) for e, _, pos in ROWS]
    # An extra training example with no feature rows still counts in n.
    return (
        spark.createDataFrame(feats, "view string, entity_id string, bucket int, value double"),
        spark.createDataFrame(train, "entity_id string, labels array<bigint>"),
    )


def test_recurrence_matches_hand_values(spark):
    feats, train = _inputs(spark)
    got = {}
    for t, weights in svm.training_steps(feats, train, [7], [10, 0, 1, 2, 3]):
        got[t] = [0.0, 0.0, 0.0]
        for r in weights.collect():
            got[t][r["bucket"]] = r["w_0"]
    assert list(got) == [0, 1, 2, 3, 10] and got.pop(0) == [0.0, 0.0, 0.0]
    for t, expected in EXPECTED.items():
        assert got[t] == pytest.approx(expected, abs=1e-9), t


def test_zero_iterations_gives_no_weights(spark):
    feats, train = _inputs(spark)
    assert svm.train_linear_svms(feats, train, [7], 0).count() == 0


def test_example_without_features_counts_in_n(spark):
    feats, train = _inputs(spark)
    extra = train.unionByName(spark.createDataFrame([("e5", [])], "entity_id string, labels array<bigint>"))
    wide = svm.train_linear_svms(feats, extra, [7], 1)
    w = {r["bucket"]: r["w_0"] for r in wide.collect()}
    # The gradient is the same, but divided by 5 instead of 4.
    assert w[0] == pytest.approx(0.75 * 4 / 5)


def test_models_are_independent(spark):
    feats, train = _inputs(spark)
    doubled = feats.unionByName(feats.selectExpr("'u' AS view", "entity_id", "bucket", "value"))
    wide = svm.train_linear_svms(doubled, train, [7, 8], 3)
    rows = {(r["view"], r["bucket"]): (r["w_0"], r["w_1"]) for r in wide.collect()}
    for b, expected in enumerate(EXPECTED[3]):
        for v in ("v", "u"):
            w7, w8 = rows.get((v, b), (0.0, 0.0))
            assert w7 == pytest.approx(expected, abs=1e-9)
    # label 8 has no positives: every row pushes its weights down.
    assert all(w8 <= 0 for _, w8 in rows.values())


def _made_up_titles(spark):
    """Made-up examples of two views; e0 has no feature and e1 is in one view only."""
    import random

    rnd = random.Random(3)
    feats = [(v, f"e{e}", b, rnd.random() * 3) for v in ("u", "v") for e in range(1, 60) if (v, e) != ("u", 1)
             for b in rnd.sample(range(30), rnd.randint(1, 9))]
    train = [(f"e{e}", [label for label in (2, 5, 9) if rnd.random() < 0.3]) for e in range(60)]
    return (spark.createDataFrame(feats, "view string, entity_id string, bucket int, value double"),
            spark.createDataFrame(train, "entity_id string, labels array<bigint>"))


@pytest.mark.parametrize("broadcast_bytes", [svm.DEFAULT_BROADCAST_BYTES, 1])
def test_long_runs_equal_plain_aggregates(spark, monkeypatch, broadcast_bytes):
    feats, train = _made_up_titles(spark)
    found = {t: w.collect() for t, w in svm.training_steps(feats, train, [2, 5, 9], [1, 6], broadcast_bytes=broadcast_bytes)}
    monkeypatch.setattr(svm, "FEW_STEPS", 6)
    for t, plain in svm.training_steps(feats, train, [2, 5, 9], [1, 6]):
        expected = {(r["view"], r["bucket"]): list(r)[2:] for r in plain.collect()}
        assert {(r["view"], r["bucket"]) for r in found[t]} == expected.keys()
        assert all(list(r)[2:] == pytest.approx(expected[r["view"], r["bucket"]], abs=1e-12) for r in found[t])


def test_packed_examples_that_share_an_entity(spark):
    from pyspark.sql import Window, functions as F

    feats, train = _made_up_titles(spark)
    twice = train.union(train.filter("entity_id < 'e3'"))
    copies = twice.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("entity_id")))
    weights = lambda rows: {(r["view"], r["bucket"]): list(r)[2:] for r in rows.collect()}
    expected = weights(svm.train_linear_svms(feats, twice, [2, 5, 9], 3))
    found = weights(svm.train_linear_svms(svm.packed(feats), copies, [2, 5, 9], 3))
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key], abs=1e-12) for key in expected)


def test_long_examples_are_sent_once(spark, monkeypatch):
    feats, train = _made_up_titles(spark)
    steps = lambda: [{(r["view"], r["bucket"]): list(r)[2:] for r in w.collect()}
                     for _, w in svm.training_steps(feats, train, [2, 5, 9], [4, 12])]
    expected, named = steps(), []
    monkeypatch.setattr(svm, "LONG_ROWS", 6)
    broadcast = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: named.append(value) or broadcast(self, value))
    for plain, found in zip(expected, steps(), strict=True):
        assert plain.keys() == found.keys()
        assert all(found[key] == pytest.approx(plain[key], abs=1e-12) for key in plain)
    longest, *changes = named
    assert 0 < len(longest[0]) <= svm.MOST_LONG and all(len(places) > 6 for places in longest[1])
    assert any((place < 0).any() for place, _, _ in changes)


def test_a_step_passes_on_only_what_changed():
    import numpy as np
    import pyarrow as pa
    from types import SimpleNamespace

    from polylabel.operators import descent

    # Two examples far inside the margin at first: they count in the first step, and no later step repeats them.
    batch = pa.RecordBatch.from_pydict({
        "labels": pa.array([[7], []], pa.list_(pa.int64())), "places": pa.array([[0], [1]], pa.list_(pa.int32())),
        "values": pa.array([[0.1], [0.2]], pa.list_(pa.float64()))})
    models, changes, sent = descent.Models("r", [7, 8], 0.01, [(2, 2)]), [], []
    for _ in range(4):
        (out,) = descent.hinge_changes(models, changes)(iter([batch]))
        sent.append(out.num_rows)
        place, label = np.divmod(out["cell"].to_numpy(), 3)
        changes.append(SimpleNamespace(value=(place, label, out["value"].to_numpy())))
    assert sent[0] > 0 and sent[1:] == [0, 0, 0]


def test_matches_mllib_sgd(spark):
    import random

    from pyspark.mllib.classification import SVMWithSGD
    from pyspark.mllib.linalg import SparseVector
    from pyspark.mllib.regression import LabeledPoint

    # Made-up sparse examples over 12 buckets; about a third are positive.
    rnd = random.Random(7)
    rows = []
    for e in range(40):
        feats = {b: float(rnd.randint(1, 3)) for b in rnd.sample(range(12), rnd.randint(0, 5))}
        rows.append((f"e{e}", feats, rnd.random() < 0.35))
    points = [LabeledPoint(1.0 if pos else 0.0, SparseVector(12, feats)) for _, feats, pos in rows]
    model = SVMWithSGD.train(spark.sparkContext.parallelize(points, 3), iterations=7, step=1.0, regParam=0.01,
                             miniBatchFraction=1.0, intercept=False, convergenceTol=0.0)
    feats_df = spark.createDataFrame(
        [("v", e, b, x) for e, feats, _ in rows for b, x in feats.items()],
        "view string, entity_id string, bucket int, value double",
    )
    train = spark.createDataFrame([(e, [1] if pos else []) for e, _, pos in rows], "entity_id string, labels array<bigint>")
    w = {r["bucket"]: r["w_0"] for r in svm.train_linear_svms(feats_df, train, [1], 7).collect()}
    for b in range(12):
        assert w.get(b, 0.0) == pytest.approx(model.weights[b], abs=1e-9)

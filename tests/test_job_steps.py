"""Sampling, written outputs, weight listing and label pairs of the jobs."""

from __future__ import annotations

import pytest

from polylabel.operators import evaluate, svm
from polylabel.plans import jobs, model_jobs
from tests.conftest import data_dir

STEPS = 2


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_sampling_keeps_whole_records_and_pairs(spark, small):
    full, half = jobs.genre_data(spark, small), jobs.genre_data(spark, small, 0.5)
    for table in ("plot_records", "keyword_pairs", "cast_pairs"):
        every = set(map(tuple, getattr(full, table).collect()))
        left = set(map(tuple, getattr(half, table).collect()))
        assert left < every
        assert 0.35 < len(left) / len(every) < 0.65


@pytest.mark.parametrize("rate", [0.0, -0.1, 1.5])
def test_sampling_rate_outside_range_is_rejected(spark, small, rate):
    with pytest.raises(ValueError):
        model_jobs.classify_genres(spark, small, iterations=1, sample_rate=rate)


def test_listings_read_back_after_a_second_run(spark, small, tmp_out):
    for job in (jobs.prepare_plot_records, jobs.prepare_cast_pairs, jobs.prepare_keyword_pairs):
        path = f"{tmp_out}/{job.__name__}"
        job(spark, small, path)
        lines = job(spark, small, path)
        back = spark.read.option("lineSep", "\n").text(path)
        assert sorted(r[0] for r in back.collect()) == sorted(r["line"] for r in lines.collect())


def test_quarantine_writes_lines_and_counts(spark, small, tmp_out):
    bad = jobs.quarantine_bad_lines(spark, small, tmp_out)
    counts = {r["dump"]: r["n"] for r in spark.read.parquet(f"{tmp_out}/counts").collect()}
    assert counts and counts == {r["dump"]: r["count"] for r in bad.groupBy("dump").count().collect()}
    with pytest.raises(ValueError):
        jobs.quarantine_bad_lines(spark, small, f"{tmp_out}/strict", strict=True)


def test_weights_of_one_model_and_of_all(spark, small, tmp_out):
    alone = {r["bucket"]: r["weight"] for r in
             model_jobs.train_svm(spark, small, "keywords", "Drama", STEPS).collect()}
    drama = next(i for i, name in jobs.genre_data(spark, small).labels if name == "Drama")
    every = model_jobs.train_one_vs_rest(spark, small, STEPS, out_dir=tmp_out)
    shared = {r["bucket"]: r["weight"] for r in
              every.filter(f"view = 'keywords' AND label_idx = {drama}").collect()}
    assert alone and alone == pytest.approx(shared, abs=1e-12)
    assert spark.read.parquet(tmp_out).count() == every.count()
    with pytest.raises(ValueError):
        model_jobs.train_svm(spark, small, "music")
    with pytest.raises(ValueError):
        model_jobs.train_one_vs_rest(spark, small, STEPS, views=["music"])


def test_small_weights_stay_and_cancelled_ones_go(spark):
    train = spark.createDataFrame([("a", [0]), ("b", [])], "entity_id string, labels array<bigint>")
    rows = [("v", "a", 1, 0.3), ("v", "b", 1, 0.3), ("v", "a", 2, 0.7), ("v", "b", 3, 0.2)]
    for scale in (1.0, 1e-13):
        feats = spark.createDataFrame([(v, e, b, x * scale) for v, e, b, x in rows],
                                      "view string, entity_id string, bucket int, value double")
        weights = svm.long_weights(svm.train_linear_svms(feats, train, [0], 1), [0])
        assert sorted(r["bucket"] for r in weights.collect()) == [2, 3]


def test_error_pairs(spark):
    flags = spark.createDataFrame(
        [("t1", 0, 1, 0), ("t1", 1, 0, 1), ("t1", 2, 0, 0), ("t2", 0, 0, 1), ("t2", 1, 0, 0), ("t2", 2, 0, 0)],
        "entity_id string, label_idx bigint, fp int, fn int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in evaluate.error_pairs(flags, [(0, "A"), (1, "B"), (2, "C")]).collect()}
    assert got == {("A", "B"): (2, 1, 0.5), ("A", "C"): (2, 0, 0.0), ("B", "A"): (1, 1, 1.0),
                   ("B", "C"): (1, 0, 0.0), ("C", "A"): (0, 0, None), ("C", "B"): (0, 0, None)}


def test_label_pairs_agree_with_label_errors(spark, small):
    pairs = model_jobs.label_error_correlation(spark, small, iterations=STEPS).collect()
    wrong = {r["label"]: r["n_wrong"] for r in model_jobs.label_errors(spark, small, iterations=STEPS).collect()}
    both = {(r["label"], r["other_label"]): r["n_both"] for r in pairs}
    assert len(both) == len(wrong) * (len(wrong) - 1)
    assert all(r["n_errors"] == wrong[r["label"]] for r in pairs)
    assert all(n == both[b, a] for (a, b), n in both.items())

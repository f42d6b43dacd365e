"""Properties of the classification job on the smallest test tables, with
few training steps: splits, sweeps, scoring modes, and derived reports."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from polylabel.operators import evaluate, svm
from polylabel.plans import jobs, model_jobs
from polylabel.plans.classify import Experiment, default_spec
from tests.conftest import data_dir

STEPS = 3


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark, small):
    return model_jobs.trained_run(spark, small, iterations=STEPS)


def _by_label(df):
    return {r["label"]: r for r in df.collect()}


def test_split_is_complete_and_disjoint(spark, small):
    split = jobs.train_test_split(spark, small)
    examples = jobs.join_views(spark, small)
    assert split.count() == examples.count() == split.select("entity_id").distinct().count()
    again = jobs.train_test_split(spark, small).repartition(7)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    counts = {r["stage"]: r["n"] for r in model_jobs.stage_counts(spark, small).collect()}
    assert counts["train"] + counts["test"] == counts["examples"]


def test_zero_iterations_vote_no(spark, small):
    rows = _by_label(model_jobs.zero_iteration_errors(spark, small))
    positives = {
        r["label"]: r["n"]
        for r in model_jobs.trained_run(spark, small, iterations=0).scores.filter("expected = 1")
        .groupBy("label_idx").count().withColumnRenamed("count", "n")
        .join(jobs.genre_data(spark, small).vocab, "label_idx").collect()
    }
    for label, r in rows.items():
        assert r["fp"] == 0
        if label != "Total":
            assert r["fn"] == positives.get(label, 0)
    assert model_jobs.trained_run(spark, small, iterations=0).summary().filter("label = 'Total'").first()["n_exact"] == 0


def test_sweep_checkpoint_equals_separate_run(spark, small):
    sweep = model_jobs.iteration_sweep(spark, small, checkpoints=[0, 2, STEPS])
    at_end = sweep.filter(F.col("iterations") == STEPS).drop("iterations")
    alone = model_jobs.classify_genres(spark, small, iterations=STEPS)
    a = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in at_end.collect())
    b = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in alone.collect())
    assert a == b
    at_zero = sweep.filter(F.col("iterations") == 0).drop("iterations", "n_exact", "exact_rate")
    zero = model_jobs.zero_iteration_errors(spark, small)
    assert sorted(map(tuple, at_zero.collect())) == sorted(map(tuple, zero.collect()))


def test_lenient_never_worse_than_majority(run):
    lenient = _by_label(run.summary("lenient"))
    majority = _by_label(run.summary("majority"))
    for label, r in lenient.items():
        assert r["fp"] <= majority[label]["fp"] and r["fn"] <= majority[label]["fn"]
    assert lenient["Total"]["n_exact"] >= majority["Total"]["n_exact"]


def test_wrong_plus_right_is_n(run):
    n = run.split.filter("split = 'test'").count()
    for r in run.summary().collect():
        assert r["n_wrong"] == r["fp"] + r["fn"]
        assert r["n_wrong"] + r["n_right"] == n * (len(run.labels) if r["label"] == "Total" else 1)


def test_histogram_and_suggestions_agree_with_flags(spark, run):
    flags = run.flags("majority")
    histogram = model_jobs.error_histogram(spark, data_dir("sf0.001"), iterations=STEPS)
    hist = {(r["n_fp"], r["n_fn"]): r["n_entities"] for r in histogram.collect()}
    exact = run.summary().filter("label = 'Total'").first()["n_exact"]
    assert hist.get((0, 0), 0) == exact
    assert sum(hist.values()) == run.scores.select("entity_id").distinct().count()
    suggested = run.scores.filter((F.col("expected") == 0) & (F.col("score") > 0.5)).count()
    assert suggested == flags.agg(F.sum("fp")).first()[0]


def test_single_view_scorings_agree(spark, small):
    from polylabel.plans.classify import run_classification

    one = run_classification(jobs.genre_data(spark, small), ["keywords"], STEPS)
    assert sorted(map(tuple, one.summary("lenient").collect())) == sorted(map(tuple, one.summary("majority").collect()))


def test_training_does_not_depend_on_partitioning(spark, run):
    d = jobs.genre_data(spark, data_dir("sf0.001"))
    train = run.split.filter("split = 'train'").select("entity_id", "labels")
    feats = d.stacked_features(["plot", "keywords", "actors"])
    a = svm.long_weights(svm.train_linear_svms(feats, train, d.label_ids, 2), d.label_ids, keep_zero=True)
    b = svm.long_weights(svm.train_linear_svms(feats.repartition(3), train.repartition(5), d.label_ids, 2),
                         d.label_ids, keep_zero=True)
    wa = {(r["view"], r["label_idx"], r["bucket"]): r["weight"] for r in a.collect()}
    wb = {(r["view"], r["label_idx"], r["bucket"]): r["weight"] for r in b.collect()}
    assert wa.keys() == wb.keys()
    assert all(abs(wa[k] - wb[k]) < 1e-9 for k in wa)


def test_experiments_share_the_features_of_their_views(spark, small):
    d = jobs.genre_data(spark, small)
    base = default_spec(d)
    one, three = (Experiment.prepare(d, specs) for specs in ([base], [replace(base, name=name) for name in "abc"]))
    rows = lambda work: sorted(map(tuple, work.features.collect()))
    assert rows(three) == rows(one)
    # One row for each title and view, whatever the number of experiments.
    assert three.features.count() == len(base.views) * base.examples.count()


def test_votes_cover_the_full_grid(spark, run):
    votes = run.votes
    n_test = run.split.filter("split = 'test'").count()
    assert votes.count() == n_test * 3 * 24
    assert votes.filter((F.col("vote") == 1) != (F.col("margin") > 0)).count() == 0


def test_unknown_views_and_fractions_are_rejected(spark, small):
    with pytest.raises(ValueError):
        jobs.join_views(spark, small, views=["plot", "music"])
    with pytest.raises(ValueError):
        jobs.join_views(spark, small, views=[])
    with pytest.raises(ValueError):
        jobs.train_test_split(spark, small, fraction=1.0)


def test_entity_diff_lists_every_test_entity(run):
    diff = evaluate.entity_diff(run.scores, run.labels)
    assert diff.count() == run.scores.select("entity_id").distinct().count()


def test_detailed_report(spark, small, run, tmp_out):
    import glob

    rep = model_jobs.classify_genres_report(spark, small, detailed=True, iterations=STEPS, out_dir=tmp_out)
    rows = rep.collect()
    n_test = run.split.filter("split = 'test'").count()
    details = sorted((r["position"], r["line"]) for r in rows if r["section"] == "detail")
    summary = sorted((r["position"], r["line"]) for r in rows if r["section"] == "summary")
    assert [p for p, _ in details] == list(range(1, n_test + 1))
    names = [line.split(": correctly classified: [")[0] for _, line in details]
    assert names == sorted(names)
    assert [p for p, _ in summary] == list(range(1, 27))
    assert summary[24][1].startswith("## Total: ") and summary[25][1].endswith(" ##")
    written = []
    for f in sorted(glob.glob(f"{tmp_out}/part-*")):
        written += open(f, encoding="utf-8").read().splitlines()
    assert written == [line for _, line in details] + [line for _, line in summary]


def _metrics(df, *keys):
    """Rows as {(keys, label): counts}."""
    return {(*[r[k] for k in keys], r["label"]): (r["fp"], r["fn"], r["n_right"]) for r in df.collect()}


def test_ablation_of_all_views_equals_the_job(spark, small):
    ablation = _metrics(model_jobs.view_ablation(spark, small, STEPS), "view_set")
    assert len({views for views, _ in ablation}) == 7
    whole = _metrics(model_jobs.classify_genres(spark, small, iterations=STEPS))
    assert {(label,): v for (views, label), v in ablation.items() if views == "plot+keywords+actors"} == whole


def test_encodings_start_from_the_single_view_jobs(spark, small):
    alone = _metrics(model_jobs.classify_by_view(spark, small, STEPS), "view")
    encoded = _metrics(model_jobs.compare_tag_encodings(spark, small, STEPS), "view", "encoding")
    defaults = {"plot": "tfidf", "keywords": "counts", "actors": "counts"}
    assert {(view, label): v for (view, encoding, label), v in encoded.items() if defaults[view] == encoding} == alone


def test_scoring_modes_are_the_two_summaries(spark, small, run):
    both = _metrics(model_jobs.compare_scoring_modes(spark, small, iterations=STEPS), "scoring")
    for mode in ("lenient", "majority"):
        assert {(label,): v for (m, label), v in both.items() if m == mode} == _metrics(run.summary(mode))


def test_misclassified_titles_are_the_counted_errors(spark, small):
    listed = model_jobs.misclassified_titles(spark, small, iterations=STEPS).groupBy("label", "error").count().collect()
    got = {(r["label"], r["error"]): r["count"] for r in listed}
    for r in model_jobs.label_errors(spark, small, iterations=STEPS).collect():
        assert got.get((r["label"], "false_positive"), 0) == r["fp"]
        assert got.get((r["label"], "false_negative"), 0) == r["fn"]


def test_scores_flags_and_reports_follow_from_the_votes(spark, small):
    """Every job on the trained run, worked out again from its votes in plain Python."""
    names = dict(jobs.genre_data(spark, small).labels)
    has = {(r["entity_id"], r["label_idx"]) for r in jobs.encode_labels(spark, small).collect()}
    votes = {}
    for r in model_jobs.predict_votes(spark, small, STEPS).collect():
        votes.setdefault((r["entity_id"], r["label_idx"]), []).append(r["vote"])
    score = {key: sum(found) / 3 for key, found in votes.items()}
    assert {len(found) for found in votes.values()} == {3}
    got = {(r["entity_id"], r["label_idx"]): (r["expected"], r["score"]) for r in model_jobs.average_votes(spark, small, STEPS).collect()}
    assert got == {key: (int(key in has), pytest.approx(s)) for key, s in score.items()}

    def flags(job):
        return {(r["entity_id"], r["label_idx"]): (r["fp"], r["fn"]) for r in job(spark, small, STEPS).collect()}

    majority = {key: (int(key not in has and sum(v) >= 2), int(key in has and sum(v) < 2)) for key, v in votes.items()}
    assert flags(model_jobs.error_flags_majority) == majority
    assert flags(model_jobs.error_flags_lenient) == {
        key: (int(key not in has and sum(v) == 3), int(key in has and sum(v) == 0)) for key, v in votes.items()}

    titles = {title for title, _ in votes}
    clean = titles - {title for (title, _), errors in majority.items() if any(errors)}
    exact = model_jobs.exact_match(spark, small, iterations=STEPS).first()
    assert tuple(exact) == (len(clean), len(titles), pytest.approx(len(clean) / len(titles)))
    fp, fn = (sum(errors[k] for errors in majority.values()) for k in (0, 1))
    total = model_jobs.total_errors(spark, small, iterations=STEPS).first()
    assert (total["label"], total["fp"], total["fn"], total["n_right"]) == ("Total", fp, fn, len(votes) - fp - fn)
    suggested = {(r["entity_id"], r["label"]): r["score"] for r in model_jobs.suggest_labels(spark, small, STEPS).collect()}
    assert suggested == {(t, names[i]): pytest.approx(score[t, i]) for (t, i), errors in majority.items() if errors[0]}


def test_top_terms_have_the_largest_weights(spark, small):
    weights = {}
    for r in model_jobs.train_one_vs_rest(spark, small, STEPS, ["plot", "keywords", "actors"]).filter("view = 'plot'").collect():
        weights.setdefault(r["label_idx"], []).append((-r["weight"], r["bucket"]))
    names = dict(jobs.genre_data(spark, small).labels)
    expected = {(names[i], rank): (bucket, -w) for i, found in weights.items()
                for rank, (w, bucket) in enumerate(sorted(x for x in found if x[0] < 0)[:4], 1)}
    terms = model_jobs.top_terms_per_label(spark, small, 4, STEPS).collect()
    assert {(r["label"], r["rank"]): (r["bucket"], r["weight"]) for r in terms} == expected
    assert all(r["terms"] == sorted(set(r["terms"])) and r["terms"] for r in terms)

"""Jobs on titles without labels, listings, samples, spellings and vote thresholds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from polylabel.functions.expressions import undo_double_encoding
from polylabel.operators import evaluate, svm, titles
from polylabel.plans import jobs, model_jobs
from polylabel.sources import dumps
from tests.conftest import data_dir

STEPS = 3


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def rows_of(df, places=9):
    return sorted(tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect())


# -- a made-up catalogue: titles about ships are Drama, those about jokes Comedy --


def test_no_labelled_title_is_predicted(spark, small):
    found = model_jobs.predict_missing_genres(spark, small, iterations=STEPS)
    labelled = jobs.encode_labels(spark, small)
    assert found.count() == found.select("entity_id").distinct().count() > 0
    assert found.join(labelled, "entity_id", "left_semi").count() == 0
    assert all(len(r.scores) == 24 for r in found.collect())


# -- other ways to split and score ------------------------------------------------

def test_titles_are_scored_by_the_views_they_have(spark, small):
    found = model_jobs.classify_any_view(spark, small, STEPS).collect()
    sets = {r.view_set for r in found}
    assert "any" in sets and len(sets) > 2 and len(found) == 25 * len(sets)
    for label in {r.label for r in found}:
        rows = {r.view_set: r for r in found if r.label == label}
        for column in ("n_test", "fp", "fn", "n_wrong", "n_right") + (("n_exact",) if label == "Total" else ()):
            assert rows["any"][column] == sum(r[column] for s, r in rows.items() if s != "any")


def test_every_example_is_tested_once(spark, small):
    found = {r.label: r for r in model_jobs.cross_validate_genres(spark, small, 3, 2).collect()}
    n = jobs.join_views(spark, small).count()
    assert {r.n for r in found.values()} == {n} and len(found) == 25
    assert found["Total"].fn == sum(r.fn for label, r in found.items() if label != "Total")
    assert found["Total"].wrong_rate == pytest.approx((found["Total"].fp + found["Total"].fn) / (24 * n))
    with pytest.raises(ValueError):
        model_jobs.cross_validate_genres(spark, small, 1)


def test_tuned_settings_are_the_best_on_validation_titles(spark, small):
    found = model_jobs.tune_label_models(spark, small, (1, 3)).collect()
    split = {r.entity_id: r.split for r in jobs.train_test_split(spark, small).collect()}
    assert len(found) == 24 and {r.n_test for r in found} == {list(split.values()).count("test")}
    assert 0 < found[0].n_validation < list(split.values()).count("train") / 2
    alone = model_jobs.tune_label_models(spark, small, (3,)).collect()
    assert {r.label: r.validation_errors for r in found}.items() <= {
        r.label: min(r.validation_errors, other.validation_errors) for r in found for other in alone if r.label == other.label}.items()


def test_catalogue_joins_all_sources(spark, small):
    entries = spark.createDataFrame(
        [("Café", "genres", "Drama"), ("CafÃ©", "keywords", "tea"), ("CafÃ©", "keywords", "tea"), ("Café", "keywords", " Tea"),
         ("Ã¼", "people", "Ann"), ("only", "summaries", "b "), ("only", "summaries", "a ")], "entity_id string, kind string, value string")
    repairs = titles.misspelled(entries.select(entries.kind.alias("dump"), "entity_id"))
    found = {r.entity_id: tuple(r)[1:] for r in titles.catalogue(entries, repairs).collect()}
    # No dump has the right spelling of the third title, so it stays as it is.
    assert found == {"Café": ([], [" Tea", "tea"], [], ["Drama"]), "Ã¼": ([], [], ["Ann"], []), "only": (["a ", "b "], [], [], [])}
    whole = jobs.build_title_catalogue(spark, small)
    assert whole.count() == whole.select("entity_id").distinct().count() >= jobs.distinct_entities_per_view(
        spark, small).select("entity_id").distinct().count()


# -- samples ---------------------------------------------------------------------

def test_sampled_lines_come_from_the_listings(spark, small):
    listed = set(map(tuple, jobs.genre_data(spark, small).listing_lines().collect()))
    draws = {rate: set(map(tuple, jobs.sample_view_lines(spark, small, rate).collect())) for rate in (0.3, 0.5, 1.0)}
    assert draws[0.3] < draws[0.5] < draws[1.0] == listed
    assert abs(len(draws[0.3]) / len(listed) - 0.3) < 0.05


def test_sampling_sweep(spark, small):
    found = model_jobs.sampling_sweep(spark, small, (0.4, 1.0), iterations=STEPS)
    whole = found.filter("sample_rate = 1").drop("sample_rate", "n_train", "n_test")
    assert rows_of(whole) == rows_of(model_jobs.classify_genres(spark, small, iterations=STEPS))
    part = found.filter("sample_rate = 0.4").drop("sample_rate", "n_train", "n_test")
    assert rows_of(part) == rows_of(model_jobs.classify_genres(spark, small, iterations=STEPS, sample_rate=0.4))
    sizes = {r.sample_rate: (r.n_train, r.n_test) for r in found.select("sample_rate", "n_train", "n_test").distinct().collect()}
    assert len(sizes) == 2 and sizes[0.4] < sizes[1.0] and sizes[0.4][1] <= sizes[1.0][1]
    for rate in (0.0, 1.2):
        with pytest.raises(ValueError):
            model_jobs.sampling_sweep(spark, small, (rate, 1.0))


# -- spellings -------------------------------------------------------------------

def test_double_encoding_is_undone_once(spark):
    twice = lambda text: text.encode().decode("latin-1")
    cases = {twice("Café (1990)"): "Café (1990)", twice(twice("Café")): twice("Café"), "Café (1990)": None, "Plain": None,
             twice("é") + "日": None, twice("naïve ß"): "naïve ß", "\x80": None, "": None, None: None,
             "\xc0\xaf": None, "\xed\xa0\x80": None}  # overlong and surrogate bytes are not UTF-8
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    assert {r.text: r.fixed for r in df.select("text", undo_double_encoding(F.col("text")).alias("fixed")).collect()} == cases


def test_repaired_titles_are_counted_per_dump(spark):
    small = data_dir("sf0.01")
    found_in = {"plot": jobs.assemble_plot_records(spark, small), "cast": jobs.flatten_cast_list(spark, small),
              "keywords": jobs.parse_keyword_pairs(spark, small), "genres": jobs.parse_genre_pairs(spark, small)}
    found_in = {dump: [r.entity_id for r in df.select("entity_id").collect()] for dump, df in found_in.items()}
    every = set().union(*found_in.values())

    def repaired(title):
        try:
            return None if title.isascii() else title.encode("latin-1").decode()
        except UnicodeError:
            return None

    expected = sorted((dump, t, repaired(t), found.count(t), repaired(t) in every)
                      for dump, found in found_in.items() for t in set(found) if repaired(t) is not None)
    assert rows_of(jobs.repair_title_encoding(spark, small)) == expected and expected


# -- votes and runs ---------------------------------------------------------------

def test_vote_thresholds(spark):
    # Label 5: votes 3 (has it), 1 (has it), 2 (lacks it), 0 (lacks it); label 6: nobody has it, no votes.
    scores = spark.createDataFrame(
        [("a", 5, 1, 1.0), ("b", 5, 1, 1 / 3), ("c", 5, 0, 2 / 3), ("d", 5, 0, 0.0), *[(t, 6, 0, 0.0) for t in "abcd"]],
        "entity_id string, label_idx bigint, expected int, score double")
    found = {(r.min_votes, r.label): tuple(r)[2:] for r in evaluate.vote_tradeoff(scores, [(5, "X"), (6, "Y")], 3).collect()}
    x = {1: (2, 1, 0, 2 / 3, 1.0, 0.8), 2: (1, 1, 1, 0.5, 0.5, 0.5), 3: (1, 0, 1, 1.0, 0.5, 2 / 3)}
    assert found == {key: value for n, row in x.items() for key, value in [
        ((n, "X"), row), ((n, "Total"), row), ((n, "Y"), (0, 0, 0, None, None, None))]}


def test_two_of_three_votes_are_the_majority(spark, small):
    found = {r.label: (r.fp, r.fn) for r in model_jobs.error_tradeoff(spark, small, STEPS).filter("min_votes = 2").collect()}
    summary = model_jobs.classify_genres(spark, small, iterations=STEPS)
    assert found == {r.label: (r.fp, r.fn) for r in summary.collect()}


# -- weights in blocks -------------------------------------------------------------

def test_blocks_of_weights_change_nothing(spark, small):
    d = jobs.genre_data(spark, small)
    train = d.split(d.examples()).filter("split = 'train'").select("entity_id", "labels")
    feats = d.stacked_features(["plot", "keywords"])
    whole = svm.train_linear_svms(feats, train, d.label_ids, STEPS)
    size = 56 * whole.groupBy("view").count().agg(F.max("count")).first()[0]
    assert len(svm.weight_blocks(whole, 24, 3 * size)) > 2
    parts = svm.train_linear_svms(feats, train, d.label_ids, STEPS, broadcast_bytes=3 * size)
    assert whole.columns == parts.columns and rows_of(whole) == rows_of(parts)
    scored = [svm.margins(feats, whole, d.label_ids, limit) for limit in (svm.DEFAULT_BROADCAST_BYTES, 3 * size)]
    assert scored[0].columns == scored[1].columns and rows_of(scored[0]) == rows_of(scored[1])


def test_a_training_step_leaves_the_training_rows_in_place(spark, small):
    from polylabel.operators.common import fixed_plan_session, in_session, reliable_checkpoint

    d = jobs.genre_data(spark, small)
    train = d.split(d.examples()).filter("split = 'train'").select("entity_id", "labels")
    rows = reliable_checkpoint(svm.join_examples(d.stacked_features(["keywords"]), train))
    placed = reliable_checkpoint(in_session(rows, fixed_plan_session(spark)).repartition("view", "entity_id"))
    first = reliable_checkpoint(svm._step(placed, None, d.label_ids, 0.01))
    plan = svm._step(placed, first, d.label_ids, 0.01)._jdf.queryExecution().executedPlan().toString()
    # One shuffle, of the partial sums per bucket; the only other exchange broadcasts the weights.
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "hashpartitioning(view" in shuffles[0] and "bucket" in shuffles[0]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

"""Training, scoring, evaluation, report and experiment jobs.

Each function takes a Spark session and the folder of input tables and
returns a DataFrame.  The default three-view run (100 iterations, 70/30
split, seed 11) is trained once per session and folder and shared by every
job that reads it: its weights are checkpointed tables, so sharing them is
as safe as reading a saved model.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.functions.expressions import repeatable_draw, safe_rate
from polylabel.operators import dataset, evaluate, features, report, svm
from polylabel.operators.archive import SWEEP_ITERATIONS
from polylabel.operators.common import reliable_checkpoint, union_all
from polylabel.plans.classify import (
    DEFAULT_FRACTION,
    DEFAULT_ITERATIONS,
    DEFAULT_SPLIT_SEED,
    Experiment,
    ListingData,
    Run,
    Spec,
    default_spec,
    predict_unlabelled,
    run_classification,
    score_experiment,
    sweep_iterations,
    train_and_score,
)
from polylabel.plans.jobs import genre_data, quarantine_bad_lines, set_aside
from polylabel.sources import sinks

SUMMARY_COLUMNS = [
    "label", "fp", "fp_rate", "fn", "fn_rate", "n_wrong", "wrong_rate", "n_right", "right_rate",
]


def trained_run(spark: SparkSession, directory: str, views=dataset.ALL_VIEWS, iterations: int = DEFAULT_ITERATIONS,
                fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SPLIT_SEED,
                sample_rate: float = 1.0) -> Run:
    """The classification run for these parameters, trained once per session and state of the input files."""
    chosen = dataset.check_views(views)
    data = genre_data(spark, directory, sample_rate)
    key = tuple(chosen), iterations, float(fraction), seed
    if key not in data.runs:
        data.runs[key] = run_classification(data, chosen, iterations, fraction, seed)
    return data.runs[key]


def _labels_only(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("label") != "Total").select(*SUMMARY_COLUMNS)


# -- training and scoring ------------------------------------------------------

def train_svm(spark: SparkSession, directory: str, view: str = "plot", label: str = "Drama",
              iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``bucket, weight``: the non-zero weights of one (view, label) model, trained alone on the three-view examples."""
    dataset.check_views([view])
    d = genre_data(spark, directory)
    idx = [i for i, name in d.labels if name == label]
    if not idx:
        raise ValueError(f"label {label!r} is not in the vocabulary")
    train = reliable_checkpoint(d.split(d.examples()).filter(F.col("split") == "train").select("entity_id", "labels"))
    feats = d.packed_features(view, None, train).select(F.lit(view).alias("view"), "*")
    return svm.long_weights(svm.train_linear_svms(feats, train, idx, iterations), idx).select("bucket", "weight")


def train_one_vs_rest(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS,
                      views=dataset.ALL_VIEWS, out_dir: str | None = None) -> DataFrame:
    """``view, label_idx, bucket, weight``: the non-zero weights of every label's
    model in the chosen views, kept as a Parquet table in ``out_dir`` (default: a
    fresh folder)."""
    run = trained_run(spark, directory, views, iterations)
    w = svm.long_weights(run.weights, [i for i, _ in run.labels])
    w = w.select(F.substring_index("view", "|", -1).alias("view"), "label_idx", "bucket", "weight")
    path = sinks.output_dir(spark, out_dir, "weights")
    w.write.mode("overwrite").parquet(path)
    return spark.read.schema(w.schema).parquet(path)


def predict_votes(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``entity_id, view, label_idx, margin, vote`` for every test entity."""
    return trained_run(spark, directory, iterations=iterations).votes


def average_votes(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``entity_id, label_idx, expected, score``: mean vote over the views."""
    return trained_run(spark, directory, iterations=iterations).scores


def error_flags_lenient(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``entity_id, label_idx, fp, fn`` where only a unanimous wrong vote is an error."""
    return trained_run(spark, directory, iterations=iterations).flags("lenient").select("entity_id", "label_idx", "fp", "fn")


def error_flags_majority(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``entity_id, label_idx, fp, fn`` under majority voting (ties are no)."""
    return trained_run(spark, directory, iterations=iterations).flags("majority").select("entity_id", "label_idx", "fp", "fn")


def entity_diff(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``entity_id, correct, missed, extra`` per test entity."""
    run = trained_run(spark, directory, iterations=iterations)
    return evaluate.entity_diff(run.scores, run.labels)


# -- metrics ----------------------------------------------------------------------

def label_errors(spark: SparkSession, directory: str, scoring: str = "majority",
                 legacy_right: bool = False, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Per-label error counts and shares of the test entities."""
    return _labels_only(trained_run(spark, directory, iterations=iterations).summary(scoring, legacy_right))


def exact_match(spark: SparkSession, directory: str, scoring: str = "majority", iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``n_exact, n, rate``: test entities without any counted error."""
    s = trained_run(spark, directory, iterations=iterations).summary(scoring, with_position=True)
    return s.filter(F.col("label") == "Total").select(
        "n_exact", F.col("n_test").alias("n"), F.col("exact_rate").alias("rate"))


def total_errors(spark: SparkSession, directory: str, scoring: str = "majority", iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """The ``Total`` row over all label decisions (wrong rate = Hamming loss)."""
    return trained_run(spark, directory, iterations=iterations).summary(scoring).filter(F.col("label") == "Total").select(*SUMMARY_COLUMNS)


def error_histogram(spark: SparkSession, directory: str, scoring: str = "majority", iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``n_fp, n_fn, n_entities``: how many test entities have each error count."""
    flags = trained_run(spark, directory, iterations=iterations).flags(scoring)
    per_entity = flags.groupBy("entity_id").agg(
        F.sum("fp").cast("int").alias("n_fp"), F.sum("fn").cast("int").alias("n_fn"))
    return per_entity.groupBy("n_fp", "n_fn").agg(F.count(F.lit(1)).alias("n_entities"))


def suggest_labels(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``entity_id, label, score``: labels a majority of views adds to a test
    title that lacks them - its false positives, offered as suggestions."""
    run = trained_run(spark, directory, iterations=iterations)
    names = F.create_map(*[x for i, name in run.labels for x in (F.lit(i).cast("bigint"), F.lit(name))])
    return run.scores.filter((F.col("expected") == 0) & (F.col("score") > 0.5)).select(
        "entity_id", F.element_at(names, F.col("label_idx")).alias("label"), "score")


def top_terms_per_label(spark: SparkSession, directory: str, k: int = 20, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """The ``k`` strongest plot buckets per label, with the training tokens in them."""
    d = genre_data(spark, directory)
    run = trained_run(spark, directory, iterations=iterations)
    names = F.create_map(*[x for i, name in d.labels for x in (F.lit(i).cast("bigint"), F.lit(name))])
    w = svm.long_weights(run.weights, d.label_ids).filter(F.col("view") == "main|plot")
    w = w.select(F.element_at(names, F.col("label_idx")).alias("label"), "bucket", "weight")
    train_ids = run.split.filter(F.col("split") == "train").select("entity_id")
    tokens = features.record_tokens(d.plot_records.join(train_ids, "entity_id", "left_semi"))
    return features.top_terms(w, tokens, k, d.num_buckets)


def error_tradeoff(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Precision and recall per label when 1, 2 or all 3 views must agree on it."""
    run = trained_run(spark, directory, iterations=iterations)
    return evaluate.vote_tradeoff(run.scores, run.labels, len(dataset.ALL_VIEWS))


def predict_missing_genres(spark: SparkSession, directory: str, views=dataset.ALL_VIEWS,
                           iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``entity_id, labels, scores``: genres for the titles that have none, learned from all that do."""
    return predict_unlabelled(genre_data(spark, directory), views, iterations)


# -- the whole job and its report ---------------------------------------------------------

def classify_genres(spark: SparkSession, directory: str, scoring: str = "majority", views=dataset.ALL_VIEWS,
                    iterations: int = DEFAULT_ITERATIONS, fraction: float = DEFAULT_FRACTION,
                    seed: int = DEFAULT_SPLIT_SEED, sample_rate: float = 1.0) -> DataFrame:
    """Raw dumps to per-label errors, the total and exact match (on the Total row).

    Lines that cannot be parsed are set aside and counted; ``sample_rate`` thins
    the parsed plot records, keyword pairs and cast pairs.
    """
    run = trained_run(spark, directory, views, iterations, fraction, seed, sample_rate=sample_rate)
    quarantine_bad_lines(spark, directory)
    return run.summary(scoring)


def classify_listings(spark: SparkSession, plots: str, cast: str, keywords: str, genres: str, vocabulary: DataFrame,
                      scoring: str = "majority", views=dataset.ALL_VIEWS, iterations: int = DEFAULT_ITERATIONS,
                      fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """``classify_genres`` started from prepared listings in four text folders instead of raw dumps."""
    data = ListingData.from_listings(spark, plots, cast, keywords, genres, vocabulary)
    set_aside(data)
    return run_classification(data, views, iterations, fraction, seed).summary(scoring)


def _report(run: Run, style: str, detailed: bool, scoring: str, noun: str) -> DataFrame:
    lines = report.summary_lines(run.summary(scoring, with_position=True), style, noun)
    details = report.detail_lines(evaluate.entity_diff(run.scores, run.labels)) if detailed else None
    return report.assemble_report(details, lines)


def classify_genres_report(spark: SparkSession, directory: str, style: str = "text", detailed: bool = False,
                           scoring: str = "majority", out_dir: str | None = None, noun: str = "movies",
                           views=dataset.ALL_VIEWS, iterations: int = DEFAULT_ITERATIONS,
                           fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SPLIT_SEED,
                           sample_rate: float = 1.0) -> DataFrame:
    """``section, position, line``: the job's text report, written to ``out_dir``,
    or printed when that is None."""
    run = trained_run(spark, directory, views, iterations, fraction, seed, sample_rate=sample_rate)
    rep = _report(run, style, detailed, scoring, noun)
    report.write_report(rep, out_dir)
    return rep


def zero_iteration_errors(spark: SparkSession, directory: str) -> DataFrame:
    """Metrics of the untrained models (every vote no): per label and Total."""
    return trained_run(spark, directory, iterations=0).summary().select(*SUMMARY_COLUMNS)


def zero_iteration_details(spark: SparkSession, directory: str) -> DataFrame:
    """``entity_id, line``: detail lines of the always-no baseline."""
    run = trained_run(spark, directory, iterations=0)
    return report.detail_lines(evaluate.entity_diff(run.scores, run.labels))


def format_zero_iteration_report(spark: SparkSession, directory: str, noun: str = "movies",
                                 out_dir: str | None = None) -> DataFrame:
    """``position, line``: the prose summary of the always-no baseline."""
    run = trained_run(spark, directory, iterations=0)
    lines = report.summary_lines(run.summary(with_position=True), "text", noun)
    report.write_report(report.assemble_report(None, lines), sinks.output_dir(spark, out_dir, "zero-iteration-report"))
    return lines


def format_zero_iteration_csv(spark: SparkSession, directory: str, noun: str = "movies") -> DataFrame:
    """``position, line``: the CSV-style summary of the always-no baseline."""
    run = trained_run(spark, directory, iterations=0)
    return report.summary_lines(run.summary(with_position=True), "csv", noun)


# -- experiments ------------------------------------------------------------------------

def classify_by_view(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS,
                     scoring: str = "majority") -> DataFrame:
    """Each view alone on its own labelled entities; all trained in one loop."""
    d = genre_data(spark, directory)
    specs = [Spec(v, [v], d.examples([v]).select("entity_id", "labels")) for v in dataset.ALL_VIEWS]
    run = train_and_score(d, specs, iterations)
    return run.summary(scoring).withColumnRenamed("run", "view")


def compare_tag_encodings(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS,
                          scoring: str = "majority") -> DataFrame:
    """Counts against presence flags for the tag views, and plot TF-IDF with and
    without a minimum document frequency of 2; one training loop for all."""
    d = genre_data(spark, directory)
    blocks = [("keywords", "counts"), ("keywords", "binary"), ("actors", "counts"), ("actors", "binary"),
              ("plot", "tfidf"), ("plot", "tfidf_min_df_2")]
    specs = [
        Spec(f"{v}:{e}", [v], d.examples([v]).select("entity_id", "labels"), {v: e})
        for v, e in blocks
    ]
    out = train_and_score(d, specs, iterations).summary(scoring)
    return out.select(
        F.substring_index("run", ":", 1).alias("view"), F.substring_index("run", ":", -1).alias("encoding"),
        *[c for c in out.columns if c != "run"])


def iteration_sweep(spark: SparkSession, directory: str, checkpoints: list[int] | None = None,
                    views=dataset.ALL_VIEWS, scoring: str = "majority", out_dir: str | None = None,
                    style: str = "text") -> DataFrame:
    """Metrics at every checkpoint of one training run (default 0, 5, ..., 100).

    Each checkpoint's report is written to ``<out_dir>/res<iterations>``
    (default: below a fresh folder).
    """
    points = sorted(set(checkpoints if checkpoints is not None else SWEEP_ITERATIONS))
    d = genre_data(spark, directory)
    summary = sweep_iterations(d, default_spec(d, views), points, scoring)
    # One small report (26 lines) per checkpoint, each its own folder.
    folder = sinks.output_dir(spark, out_dir, "sweep")
    lines = reliable_checkpoint(report.summary_lines(summary, style, by=["iterations"]))
    for k in points:
        one = lines.filter(F.col("iterations") == k).select(F.lit("summary").alias("section"), "position", "line")
        report.write_report(one, f"{folder}/res{k}")
    return summary.drop("position", "denominator", "n_test")


def sampling_sweep(spark: SparkSession, directory: str, rates: tuple[float, ...] = (0.25, 0.5, 1.0),
                   views=dataset.ALL_VIEWS, scoring: str = "majority", iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """The whole job on samples of the views' rows, one row per ``sample_rate`` and label.

    Samples are nested: a higher rate keeps all rows of a lower one.  Each has
    its own features and examples; all are trained in one loop.
    """
    samples = {float(rate): genre_data(spark, directory, float(rate)) for rate in sorted(set(rates))}
    specs = [replace(default_spec(part, views), name=str(rate), data=part) for rate, part in samples.items()]
    run = train_and_score(genre_data(spark, directory), specs, iterations)
    size = lambda side: F.count_if(F.col("split") == side).alias(f"n_{side}")
    sizes = run.split.groupBy("run").agg(size("train"), size("test"))
    summary = run.summary(scoring) if run.by else run.summary(scoring).withColumn("run", F.lit(specs[0].name))
    sizes = spark.createDataFrame([(s.name,) for s in specs], "run string").join(sizes, "run", "left")
    return summary.join(F.broadcast(sizes), "run").select(
        F.col("run").cast("double").alias("sample_rate"), "label",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_train", "n_test")],
        *SUMMARY_COLUMNS[1:], "n_exact", "exact_rate")


VIEW_SETS = [
    "+".join(c) for r in (1, 2, 3) for c in combinations(dataset.ALL_VIEWS, r)
]


def view_ablation(spark: SparkSession, directory: str, iterations: int = 50, scoring: str = "majority") -> DataFrame:
    """All seven view combinations on the entities having all three views.

    The three views are trained once on the common subset; a combination's
    score averages the votes of its views.
    """
    d = genre_data(spark, directory)
    subset = dataset.common_subset(d.label_sets, d.entities)
    run = run_classification(d, dataset.ALL_VIEWS, iterations, subset=subset)
    test_labels = run.split.filter(F.col("split") == "test").select("entity_id", "labels")
    scores = evaluate.combine_views(run.votes, test_labels, VIEW_SETS)
    groups = spark.createDataFrame([(s,) for s in VIEW_SETS], "view_set string")
    return evaluate.summarize(evaluate.error_flags(scores, scoring), d.labels, groups, ["view_set"])


def classify_any_view(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS,
                      fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """Metrics over all labelled titles with at least one view, by the views they have.

    Each view is trained on the titles that have it, and a test title is scored
    by its own views.  ``view_set`` 'any' covers all test titles.
    """
    d = genre_data(spark, directory)
    flags = dataset.view_flags(d.entities)
    known = d.label_sets.join(flags, "entity_id")
    spec = Spec("main", list(dataset.ALL_VIEWS), known.select("entity_id", "labels"), own_views=True)
    run = train_and_score(d, [spec], iterations, fraction, seed)
    own = F.array_join(F.array_compact(F.array(*[F.when(F.col(f"has_{v}"), v) for v in dataset.ALL_VIEWS])), "+")
    errors = run.flags().join(flags.select("entity_id", own.alias("own")), "entity_id").select(
        "*", F.explode(F.array("own", F.lit("any"))).alias("view_set"))
    groups = errors.select("view_set").union(spark.createDataFrame([("any",)], "view_set string")).distinct()
    summary = evaluate.summarize(errors, run.labels, groups, ["view_set"], with_position=True)
    return summary.select("view_set", "label", "n_test", *SUMMARY_COLUMNS[1:], "n_exact", "exact_rate")


def cross_validate_genres(spark: SparkSession, directory: str, folds: int = 5, iterations: int = 50,
                          views=dataset.ALL_VIEWS, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """Metrics with every example tested once, by models of the other folds; all folds are trained in one loop."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {folds}")
    d = genre_data(spark, directory)
    base = default_spec(d, views)
    specs = [replace(base, name=str(k)) for k in range(1, folds + 1)]
    fold = (F.floor(repeatable_draw(seed, F.col("entity_id")) * folds) + 1).cast("string")
    split = base.examples.select(F.explode(F.array(*[F.lit(s.name) for s in specs])).alias("run"), "entity_id", "labels",
                                 F.when(fold == F.col("run"), "test").otherwise("train").alias("split"))
    run = score_experiment(Experiment.of_split(d, specs, split), iterations)
    return evaluate.pooled_folds(run.summary(with_position=True))


# A label's own settings are chosen on this share of the training titles, drawn with this seed.
VALIDATION_SHARE, VALIDATION_SEED = 0.2, 12


def tune_label_models(spark: SparkSession, directory: str, checkpoints: tuple[int, ...] = tuple(SWEEP_ITERATIONS[1:]),
                      fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """For each label the views and iteration count with the fewest errors on
    validation titles, and the errors of that choice on test titles.

    Training passes every iteration count once; only error counts are kept.
    Ties go to fewer iterations, then to the view set named first.
    """
    d = genre_data(spark, directory)
    spec = default_spec(d)
    held_back = repeatable_draw(VALIDATION_SEED, F.col("entity_id")) < VALIDATION_SHARE
    sides = reliable_checkpoint(d.split(spec.examples, fraction, seed).withColumn(
        "side", F.when((F.col("split") == "train") & held_back, "validation").otherwise(F.col("split"))))
    split = sides.select(F.lit(spec.name).alias("run"), "entity_id", "labels",
                         F.when(F.col("side") == "train", "train").otherwise("test").alias("split"))
    work = Experiment.of_split(d, [spec], split)
    judged = sides.filter(F.col("side") != "train").select("entity_id", "labels", "side")
    counts = []
    for iterations, weights in work.train(list(checkpoints)):
        votes = work.votes(weights).withColumn("view", F.substring_index("view", "|", -1))
        flags = evaluate.error_flags(evaluate.combine_views(votes, judged, VIEW_SETS)).join(judged.drop("labels"), "entity_id")
        side = lambda name, count: F.coalesce(F.sum(F.when(F.col("side") == name, count)), F.lit(0)).cast("bigint")
        counts.append(reliable_checkpoint(flags.groupBy("view_set", "label_idx").agg(
            side("validation", F.col("fp") + F.col("fn")).alias("validation_errors"),
            side("test", F.col("fp")).alias("fp"), side("test", F.col("fn")).alias("fn"),
        ).withColumn("iterations", F.lit(iterations))))
    settings = spark.createDataFrame(
        [(i, name, s, place, k) for i, name in d.labels for place, s in enumerate(VIEW_SETS) for k in sorted(set(checkpoints))],
        "label_idx bigint, label string, view_set string, place int, iterations int")
    found = settings.join(union_all(counts), ["label_idx", "view_set", "iterations"], "left").fillna(0)
    best = found.groupBy("label").agg(F.min(F.struct(
        "validation_errors", "iterations", "place", "view_set", "fp", "fn")).alias("best")).select("label", "best.*")
    sizes = {r["side"]: r["count"] for r in sides.groupBy("side").count().collect()}  # three rows at most
    size = lambda name: F.lit(sizes.get(name, 0)).cast("bigint").alias(f"n_{name}")
    return best.select("*", size("validation"), size("test")).select(
        "label", "view_set", "iterations", "n_validation", "validation_errors", "n_test", "fp", "fn",
        safe_rate(F.col("fp") + F.col("fn"), F.col("n_test")).alias("wrong_rate"))


def compare_scoring_modes(spark: SparkSession, directory: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """The default run's metrics under lenient and majority scoring."""
    run = trained_run(spark, directory, iterations=iterations)
    return union_all([
        run.summary(mode).select(F.lit(mode).alias("scoring"), "*") for mode in ("lenient", "majority")
    ])


def stage_counts(spark: SparkSession, directory: str) -> DataFrame:
    """``stage, n``: rows at each stage of the default job."""
    d = genre_data(spark, directory)
    split = d.split(d.examples()).select("entity_id", "split")
    ents = d.entities
    parts = [
        ents.filter(F.col("view") == "plot").select(F.lit("plot_entities").alias("stage")),
        ents.filter(F.col("view") == "keywords").select(F.lit("keyword_entities").alias("stage")),
        ents.filter(F.col("view") == "actors").select(F.lit("actor_entities").alias("stage")),
        d.label_sets.select(F.lit("labelled").alias("stage")),
        split.select(F.lit("examples").alias("stage")),
        split.select(F.col("split").alias("stage")),
        d.bad_lines.select(F.lit("bad_lines").alias("stage")),
    ]
    counts = union_all(parts).groupBy("stage").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(s,) for s in (
        "plot_entities", "keyword_entities", "actor_entities", "labelled", "examples", "train", "test", "bad_lines")],
        "stage string")
    return names.join(counts, "stage", "left").select("stage", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def misclassified_titles(spark: SparkSession, directory: str, scoring: str = "majority", iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``label, entity_id, error, score``: every test title counted as an error
    for a label (``error`` is 'false_positive' or 'false_negative'), to
    inspect what each label's model gets wrong."""
    run = trained_run(spark, directory, iterations=iterations)
    names = F.create_map(*[x for i, name in run.labels for x in (F.lit(i).cast("bigint"), F.lit(name))])
    flags = run.flags(scoring).filter((F.col("fp") == 1) | (F.col("fn") == 1))
    return flags.select(
        F.element_at(names, F.col("label_idx")).alias("label"),
        "entity_id",
        F.when(F.col("fp") == 1, "false_positive").otherwise("false_negative").alias("error"),
        "score",
    )


def label_error_correlation(spark: SparkSession, directory: str, scoring: str = "majority",
                            iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """For every pair of labels, how often titles with an error on the one have an
    error on the other too: labels that the models confuse."""
    run = trained_run(spark, directory, iterations=iterations)
    return evaluate.error_pairs(run.flags(scoring), run.labels)

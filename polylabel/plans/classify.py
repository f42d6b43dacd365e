"""The genre classification job, built from the operators.

``GenreData`` parses the raw dumps once per job and exposes the intermediate
tables (data lines, records, pairs, features, labels, examples) lazily;
``run_classification`` trains and scores, and returns long score tables that
the metric and report functions consume.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.functions.expressions import DEFAULT_NUM_BUCKETS
from polylabel.operators import dataset, evaluate, features, labels as labelops, svm
from polylabel.operators.common import reliable_checkpoint, union_all, vocabulary_frame, vocabulary_labels
from polylabel.sources import dumps, parsers

DEFAULT_ITERATIONS = 100
DEFAULT_FRACTION = 0.7
DEFAULT_SPLIT_SEED = 11
DEFAULT_SAMPLE_SEED = 5


@dataclass
class GenreData:
    """Raw inputs of the genre classifier and everything derived from them.

    ``plot_lines``, ``keyword_lines``, ``genre_lines``: line tables with string
    lines; ``cast_lines``: a line table whose lines are ISO-8859-1 bytes (or
    already decoded strings).  ``vocabulary``: ``label_idx, label``.
    ``runs`` holds the trained runs that jobs share.
    """

    spark: SparkSession
    plot_lines: DataFrame
    cast_lines: DataFrame
    keyword_lines: DataFrame
    genre_lines: DataFrame
    vocabulary: DataFrame
    num_buckets: int = DEFAULT_NUM_BUCKETS
    block_lines: int = parsers.DEFAULT_BLOCK_LINES
    runs: dict = field(default_factory=dict)
    samples: dict = field(default_factory=dict)

    @classmethod
    def from_directory(cls, spark: SparkSession, directory: str, **kw) -> "GenreData":
        """Load the five tables ``plot_dump, cast_dump, keyword_dump, genre_dump,
        label_vocab`` from ``directory``."""
        return cls(
            spark,
            dumps.read_table(spark, directory, "plot_dump"),
            dumps.read_table(spark, directory, "cast_dump"),
            dumps.read_table(spark, directory, "keyword_dump"),
            dumps.read_table(spark, directory, "genre_dump"),
            dumps.read_table(spark, directory, "label_vocab"),
            **kw,
        )

    def thinned(self, rate: float, seed: int = DEFAULT_SAMPLE_SEED) -> "GenreData":
        """The same inputs with a share of the plot records, keyword pairs and cast pairs.

        Rows are drawn after parsing, so every one left is whole, and a higher
        rate keeps all that a lower one keeps.  Labels are never sampled.
        """
        part = replace(self, runs={}, samples={})
        part.genre_pairs = self.genre_pairs
        for name in ("plot_records", "keyword_pairs", "cast_pairs"):
            setattr(part, name, dumps.sample_lines(getattr(self, name), rate, seed))
        return part

    def sample(self, rate: float) -> "GenreData":
        """``thinned`` at ``rate``, shared by the jobs that ask for the same rate."""
        if rate not in self.samples:
            self.samples[rate] = self.thinned(rate)
        return self.samples[rate]

    # -- labels ---------------------------------------------------------
    @cached_property
    def labels(self) -> list[tuple[int, str]]:
        return vocabulary_labels(self.vocabulary)

    @cached_property
    def label_ids(self) -> list[int]:
        return [i for i, _ in self.labels]

    @cached_property
    def vocab(self) -> DataFrame:
        return vocabulary_frame(self.spark, self.labels)

    # -- data lines -----------------------------------------------------
    @cached_property
    def plot_data(self) -> DataFrame:
        return dumps.strip_header(self.plot_lines.select(*dumps.LINE_COLUMNS), dumps.PLOT_MARKER)

    @cached_property
    def cast_data(self) -> DataFrame:
        lines = dumps.decode_latin1(self.cast_lines.select(*dumps.LINE_COLUMNS))
        return dumps.strip_header(lines, dumps.CAST_MARKER)

    @cached_property
    def keyword_data(self) -> DataFrame:
        return dumps.strip_header(self.keyword_lines.select(*dumps.LINE_COLUMNS), dumps.KEYWORD_MARKER)

    @cached_property
    def genre_data(self) -> DataFrame:
        return dumps.strip_header(self.genre_lines.select(*dumps.LINE_COLUMNS), dumps.GENRE_MARKER)

    # -- parsed ---------------------------------------------------------
    @cached_property
    def plot_records(self) -> DataFrame:
        return self.persist(parsers.assemble_plot_records(self.plot_data, self.block_lines))

    @cached_property
    def plot_lines_normalised(self) -> DataFrame:
        return parsers.render_plot_lines(self.plot_records)

    @cached_property
    def plot_texts(self) -> DataFrame:
        """Plot records as read back from the normalised listing (a text
        holding ':::' is cut there)."""
        return parsers.parse_plot_text_lines(self.plot_lines_normalised)

    @cached_property
    def cast_pairs(self) -> DataFrame:
        return self.persist(parsers.flatten_cast_list(self.cast_data, self.block_lines))

    @cached_property
    def keyword_pairs(self) -> DataFrame:
        return self.persist(parsers.parse_pairs(self.keyword_data, "tag"))

    @cached_property
    def genre_pairs(self) -> DataFrame:
        return self.persist(parsers.parse_pairs(self.genre_data, "label"))

    def listing_lines(self) -> DataFrame:
        """``file, line_no, line`` of the normalised plot, keyword and cast listings."""
        return union_all([self.plot_lines_normalised, parsers.render_pair_lines(self.keyword_pairs, "tag"),
                          parsers.render_cast_lines(self.cast_pairs)])

    @cached_property
    def bad_lines(self) -> DataFrame:
        return union_all([
            parsers.bad_pair_lines(self.keyword_data).select(F.lit("keywords").alias("dump"), *dumps.LINE_COLUMNS),
            parsers.bad_pair_lines(self.genre_data).select(F.lit("genres").alias("dump"), *dumps.LINE_COLUMNS),
            parsers.bad_plot_lines(self.plot_lines_normalised).select(F.lit("plot").alias("dump"), *dumps.LINE_COLUMNS),
        ])

    # -- features -------------------------------------------------------
    @cached_property
    def plot_tf(self) -> DataFrame:
        return self.persist(features.hash_plot_terms(self.plot_records, self.num_buckets))

    @cached_property
    def plot_entity_count(self) -> int:
        return self.plot_records.select("entity_id").distinct().count()

    @cached_property
    def plot_idf(self) -> DataFrame:
        return features.fit_idf(self.plot_tf, self.plot_entity_count)

    def plot_features(self, min_df: int | None = None) -> DataFrame:
        return features.tfidf(self.plot_tf, self.plot_idf, min_df)

    @cached_property
    def plot_terms(self) -> DataFrame:
        """``plot_tf`` with one row per title."""
        return self.persist(features.pack_plot_terms(self.plot_records, self.num_buckets))

    def packed_features(self, view: str, encoding: str | None, entities: DataFrame) -> DataFrame:
        """``view_features`` of these entities with one row for each: ``entity_id, buckets, values``."""
        if view != "plot" or encoding not in (None, "tfidf") and not encoding.startswith("tfidf_min_df_"):
            return svm.packed(self.view_features(view, encoding).join(entities, "entity_id", "left_semi"))
        min_df = int(encoding.rsplit("_", 1)[1]) if encoding and encoding != "tfidf" else 0
        weighed = features.pack_tfidf(self.plot_terms, self.plot_entity_count, self.num_buckets, min_df)
        return weighed.join(entities, "entity_id", "left_semi")

    @cached_property
    def keyword_features(self) -> DataFrame:
        return features.hash_tags(self.keyword_pairs, "tag", self.num_buckets)

    @cached_property
    def cast_features(self) -> DataFrame:
        return features.hash_tags(self.cast_pairs, "tag", self.num_buckets)

    def view_features(self, view: str, encoding: str | None = None) -> DataFrame:
        """Features of one view: ``entity_id, bucket, value``.

        ``encoding``: plot 'tfidf' (default) or 'tfidf_min_df_<k>'; tags
        'counts' (default) or 'binary'.
        """
        if view == "plot":
            if encoding in (None, "tfidf"):
                return self.plot_features()
            if encoding.startswith("tfidf_min_df_"):
                return self.plot_features(int(encoding.rsplit("_", 1)[1]))
        elif view in ("keywords", "actors"):
            base = self.keyword_features if view == "keywords" else self.cast_features
            if encoding in (None, "counts"):
                return base
            if encoding == "binary":
                return features.binary_tags(base)
        raise ValueError(f"unknown encoding {encoding!r} for view {view!r}")

    def stacked_features(self, views: list[str], encodings: dict[str, str] | None = None) -> DataFrame:
        encodings = encodings or {}
        return union_all([
            self.view_features(v, encodings.get(v)).select(F.lit(v).alias("view"), "entity_id", "bucket", "value")
            for v in views
        ])

    # -- entities, labels, examples -------------------------------------
    @cached_property
    def entities(self) -> DataFrame:
        return dataset.view_entities(
            {"plot": self.plot_records, "keywords": self.keyword_pairs, "actors": self.cast_pairs}
        )

    @cached_property
    def encoded_labels(self) -> DataFrame:
        return labelops.encode_labels(self.genre_pairs, self.vocab)

    @cached_property
    def label_sets(self) -> DataFrame:
        return labelops.label_sets(self.encoded_labels)

    def examples(self, views=dataset.ALL_VIEWS, subset: DataFrame | None = None) -> DataFrame:
        """``entity_id, labels, has_*``: labelled entities with every selected view
        (restricted to ``subset`` entities when given)."""
        ex = dataset.join_views(self.label_sets, self.entities, views)
        if subset is not None:
            ex = ex.join(subset.select("entity_id"), "entity_id", "left_semi")
        return ex

    def split(self, examples: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
        return dataset.split_examples(examples, fraction, seed)

    def persist(self, df: DataFrame) -> DataFrame:
        """Materialise a shared intermediate table (parsed pairs, records,
        term counts, example splits) as a reliable checkpoint: later jobs
        read it through a short plan, and a lost executor costs a re-read,
        not a re-parse."""
        return reliable_checkpoint(df)

    def release(self) -> None:
        """Forget trained runs and samples; their tables stay in the checkpoint
        folder until the cluster's own retention removes them."""
        self.runs.clear()
        self.samples.clear()


class ListingData(GenreData):
    """The same inputs, given as the normalised listings that the preparation jobs write.

    Listings have no header or footer.  Their plot lines are ``title:::text``,
    keyword and genre lines ``title<TAB>value`` and cast lines ``person<TAB>title``.
    """

    @classmethod
    def from_listings(cls, spark: SparkSession, plots: str, cast: str, keywords: str, genres: str,
                      vocabulary: DataFrame, **kw) -> "ListingData":
        """Read the listings from text folders."""
        return cls(spark, *[dumps.read_text_lines(spark, path) for path in (plots, cast, keywords, genres)], vocabulary, **kw)

    @cached_property
    def plot_records(self) -> DataFrame:
        return self.persist(parsers.parse_plot_text_lines(self.plot_lines))

    @cached_property
    def cast_pairs(self) -> DataFrame:
        return self.persist(parsers.parse_pairs(self.cast_lines, "tag", key_field=1))

    @cached_property
    def keyword_pairs(self) -> DataFrame:
        return self.persist(parsers.parse_pairs(self.keyword_lines, "tag"))

    @cached_property
    def genre_pairs(self) -> DataFrame:
        return self.persist(parsers.parse_pairs(self.genre_lines, "label"))

    @cached_property
    def bad_lines(self) -> DataFrame:
        pairs = {"cast": self.cast_lines, "keywords": self.keyword_lines, "genres": self.genre_lines}
        return union_all([bad.select(F.lit(dump).alias("dump"), *dumps.LINE_COLUMNS) for dump, bad in [
            ("plot", parsers.bad_plot_lines(self.plot_lines)),
            *[(dump, parsers.bad_pair_lines(lines)) for dump, lines in pairs.items()]]])


@dataclass
class Spec:
    """One experiment of a training run: a name, its views (and their feature
    encodings) and its labelled examples ``entity_id, labels``.  Features come
    from ``data``, or from the run's inputs if that is None.  With ``own_views``
    an example counts only in the views it has entries in."""

    name: str
    views: list[str]
    examples: DataFrame
    encodings: dict[str, str] | None = None
    data: GenreData | None = None
    own_views: bool = False

    def models(self, split: DataFrame, data: GenreData) -> DataFrame:
        """The examples of this experiment with every model (key in ``view``) that they belong to."""
        found = split.filter(F.col("run") == self.name).select(
            "*", F.explode(F.array(*[F.lit(self.model_key(v)) for v in self.views])).alias("view"))
        if not self.own_views:
            return found
        present = (self.data or data).entities.select(F.concat(F.lit(self.model_key("")), "view").alias("view"), "entity_id")
        return found.join(present, ["view", "entity_id"], "left_semi").select(*found.columns)

    def model_key(self, view: str) -> str:
        return f"{self.name}|{view}"


@dataclass
class Run:
    """Output of one training and scoring run over one or more specs.

    ``votes`` and ``scores`` carry the keys in ``by``: ``run`` (the spec name)
    when there are several specs.
    """

    labels: list[tuple[int, str]]
    split: DataFrame          # run, entity_id, labels, split
    weights: DataFrame        # view (model key), bucket, w_* (wide)
    votes: DataFrame          # [run,] entity_id, view, label_idx, margin, vote
    scores: DataFrame         # [run,] entity_id, label_idx, expected, score
    by: list[str]
    groups: DataFrame | None = None

    def flags(self, scoring: str = "majority") -> DataFrame:
        return evaluate.error_flags(self.scores, scoring)

    def summary(self, scoring: str = "majority", legacy_right: bool = False, with_position: bool = False) -> DataFrame:
        return evaluate.summarize(self.flags(scoring), self.labels, self.groups, self.by, legacy_right, with_position)


@dataclass
class Experiment:
    """Examples and features of one or more specs, ready to train on and to score."""

    data: GenreData
    specs: list[Spec]
    split: DataFrame          # run, entity_id, labels, split
    models: DataFrame         # run, entity_id, labels, split, view (model key), source
    features: DataFrame       # source, entity_id, buckets, values

    @classmethod
    def prepare(cls, data: GenreData, specs: list[Spec], fraction: float = DEFAULT_FRACTION,
                seed: int = DEFAULT_SPLIT_SEED) -> "Experiment":
        """Split every spec's examples and collect the features of its views."""
        dataset.check_fraction(fraction)
        split = union_all([
            data.split(s.examples.select("entity_id", "labels"), fraction, seed).select(
                F.lit(s.name).alias("run"), "entity_id", "labels", "split")
            for s in specs
        ])
        return cls.of_split(data, specs, split)

    @classmethod
    def of_split(cls, data: GenreData, specs: list[Spec], split: DataFrame) -> "Experiment":
        """Use examples that are split already (``run, entity_id, labels, split``)."""
        names = [s.name for s in specs]
        if len(set(names)) != len(names) or not specs:
            raise ValueError("spec names must be unique and non-empty")
        split = data.persist(split)
        # Experiments on the same features of a view share them under the name of their source.
        sources, source_of = {}, {}
        for s in specs:
            for v in s.views:
                encoding = (s.encodings or {}).get(v)
                name, _ = sources.setdefault((id(s.data or data), v, encoding), (str(len(sources)), s.data or data))
                source_of[s.model_key(v)] = name
        named = F.create_map(*[F.lit(x) for pair in source_of.items() for x in pair])
        models = union_all([s.models(split, data) for s in specs]).withColumn("source", F.element_at(named, F.col("view")))
        # Only example entities are trained or scored: keep their features once, a row for each entity.
        feats = data.persist(union_all([
            inputs.packed_features(view, encoding, models.filter(F.col("source") == name).select("entity_id")).select(
                F.lit(name).alias("source"), "entity_id", "buckets", "values")
            for (_, view, encoding), (name, inputs) in sources.items()]))
        return cls(data, specs, split, models, feats)

    def train(self, snapshots: list[int], reg: float = svm.DEFAULT_REG) -> Iterator[tuple[int, DataFrame]]:
        """One model per (spec, view, label), all in a single loop: ``iterations, weights`` at each snapshot."""
        train = self.models.filter(F.col("split") == "train").select("view", "source", "entity_id", "labels")
        return svm.training_steps(self.features, train, self.data.label_ids, snapshots, reg)

    @cached_property
    def tested(self) -> DataFrame:
        """``view (model key), entity_id, buckets, values`` of every test entity."""
        test = self.models.filter(F.col("split") == "test").select("source", "entity_id", "view")
        return self.data.persist(self.features.join(test, ["source", "entity_id"]).drop("source"))

    def votes(self, weights: DataFrame) -> DataFrame:
        """``run, entity_id, view (model key), label_idx, margin, vote`` of every test entity."""
        test = self.models.filter(F.col("split") == "test").select("run", "entity_id", "view")
        margins = svm.margins(svm.unpacked(self.tested), weights, self.data.label_ids)
        return evaluate.vote_grid_for(test, margins, self.data.label_ids)

    def scores(self, votes: DataFrame) -> DataFrame:
        """``run, entity_id, label_idx, expected, score`` of every test entity."""
        labels = self.split.filter(F.col("split") == "test").select("run", "entity_id", "labels")
        return evaluate.average_votes(votes, labels, by=["run"])


def train_and_score(
    data: GenreData,
    specs: list[Spec],
    iterations: int = DEFAULT_ITERATIONS,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SPLIT_SEED,
    reg: float = svm.DEFAULT_REG,
) -> Run:
    """Split every spec's examples, train one model per (spec, view, label) in
    a single loop, and score each spec's test entities by its views' votes."""
    return score_experiment(Experiment.prepare(data, specs, fraction, seed), iterations, reg)


def score_experiment(work: Experiment, iterations: int = DEFAULT_ITERATIONS, reg: float = svm.DEFAULT_REG) -> Run:
    """Train an experiment's models and keep the votes and scores of its test entities."""
    data, specs = work.data, work.specs
    ((_, weights),) = work.train([iterations], reg)
    # Votes and scores feed many reports; reliable checkpoints give every
    # later query a short plan and survive the loss of an executor.
    votes = reliable_checkpoint(work.votes(weights))
    scores = reliable_checkpoint(work.scores(votes))
    votes = votes.withColumn("view", F.substring_index("view", "|", -1))
    if len(specs) == 1:
        return Run(data.labels, work.split, weights, votes.drop("run"), scores.drop("run"), [])
    groups = data.spark.createDataFrame([(s.name,) for s in specs], "run string")
    return Run(data.labels, work.split, weights, votes, scores, ["run"], groups)


def sweep_iterations(data: GenreData, spec: Spec, checkpoints: list[int], scoring: str = "majority",
                     fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """Error metrics (with positions) at every checkpoint of one training run, by ``iterations``.

    Each checkpoint is scored when training reaches it, and only its error
    counts are kept.
    """
    work = Experiment.prepare(data, [spec], fraction, seed)
    found = []
    for iterations, weights in work.train(checkpoints):
        flags = evaluate.error_flags(work.scores(work.votes(weights)).drop("run"), scoring)
        summary = evaluate.summarize(flags, data.labels, with_position=True)
        found.append(reliable_checkpoint(summary.select(F.lit(iterations).alias("iterations"), "*")))
    return union_all(found)


def predict_unlabelled(data: GenreData, views=dataset.ALL_VIEWS, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``entity_id, labels, scores``: labels for the titles that have none.

    All labelled entities with the selected views are trained on, none is held
    out, and every other entity with those views is scored.  ``scores`` has the
    share of views voting for each label, in vocabulary order; ``labels`` names
    those with more than half.
    """
    spec = default_spec(data, views)
    unknown = dataset.unlabelled_entities(data.label_sets, data.entities, spec.views)
    split = union_all([
        spec.examples.select("entity_id", "labels", F.lit("train").alias("split")),
        unknown.select("entity_id", F.array().cast("array<bigint>").alias("labels"), F.lit("test").alias("split")),
    ]).select(F.lit(spec.name).alias("run"), "*")
    work = Experiment.of_split(data, [spec], split)
    ((_, weights),) = work.train([iterations])
    return evaluate.predicted_labels(work.scores(work.votes(weights)), data.labels)


def train_on_labelled(data: GenreData, views=dataset.ALL_VIEWS, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``view, bucket, w_0 ..``: models trained on every labelled entity with the selected views, none held out."""
    spec = default_spec(data, views)
    split = spec.examples.select(F.lit(spec.name).alias("run"), "entity_id", "labels", F.lit("train").alias("split"))
    ((_, weights),) = Experiment.of_split(data, [spec], split).train([iterations])
    return weights.drop("_size").withColumn("view", F.substring_index("view", "|", -1))


def default_spec(data: GenreData, views=dataset.ALL_VIEWS, encodings: dict[str, str] | None = None,
                 subset: DataFrame | None = None) -> Spec:
    """Labelled entities having every selected view."""
    chosen = dataset.check_views(views)
    return Spec("main", chosen, data.examples(chosen, subset).select("entity_id", "labels"), encodings)


def run_classification(
    data: GenreData,
    views=dataset.ALL_VIEWS,
    iterations: int = DEFAULT_ITERATIONS,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SPLIT_SEED,
    encodings: dict[str, str] | None = None,
    subset: DataFrame | None = None,
    reg: float = svm.DEFAULT_REG,
) -> Run:
    """The classification job for one view set: labelled entities having every
    selected view, split, trained and scored."""
    return train_and_score(data, [default_spec(data, views, encodings, subset)], iterations, fraction, seed, reg)

"""Jobs over archived run reports (``run_archive``) and the label vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.operators import archive
from polylabel.operators.common import vocabulary_labels
from polylabel.sources.dumps import read_table
from polylabel.sources.sinks import output_dir


def _archive(spark: SparkSession, directory: str) -> DataFrame:
    return read_table(spark, directory, "run_archive")


def _label_names(spark: SparkSession, directory: str) -> list[str]:
    return [name for _, name in vocabulary_labels(read_table(spark, directory, "label_vocab"))]


def collect_run_results(spark: SparkSession, directory: str) -> DataFrame:
    """Per-label and total metrics of every archived run, values as printed."""
    return archive.collect_results(_archive(spark, directory))


def filter_run_results(spark: SparkSession, directory: str, labels: list[str] | None = None) -> DataFrame:
    """Collected rows of the chosen labels (default: the vocabulary), no totals."""
    chosen = labels if labels is not None else _label_names(spark, directory)
    return archive.filter_results(collect_run_results(spark, directory), chosen)


def pivot_runs(spark: SparkSession, directory: str) -> DataFrame:
    """Eight metric rows per experiment and label, one column per iteration count."""
    names = _label_names(spark, directory)
    filtered = archive.filter_results(archive.collect_results(_archive(spark, directory)), names)
    return archive.pivot_results(filtered, names)


def write_run_pivot(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """``experiment, label, metric_pos, line`` with values as printed in the
    archive, written to ``out_dir``
    (default: a fresh folder) as ';'-separated files per label and per experiment."""
    names = _label_names(spark, directory)
    parsed = archive.parse_results(_archive(spark, directory))
    texts = parsed.select("experiment", "iterations", "label", "text.*")
    filtered = archive.filter_results(texts, names)
    lines = archive.pivot_lines(archive.pivot_results(filtered, names, value="text"))
    archive.write_pivot(lines, output_dir(spark, out_dir, "run-pivot"))
    return lines


def learning_curve(spark: SparkSession, directory: str) -> DataFrame:
    """Exact-match rate of every archived run, with the experiment's view set."""
    return archive.learning_curve(_archive(spark, directory))


def sweep_setbacks(spark: SparkSession, directory: str) -> DataFrame:
    """Where more training iterations gave an archived experiment more errors on a label."""
    return archive.setbacks(collect_run_results(spark, directory))


def best_run_per_experiment(spark: SparkSession, directory: str) -> DataFrame:
    """Each experiment's best exact-match run and its total wrong rate."""
    a = _archive(spark, directory)
    return archive.best_runs(archive.learning_curve(a), archive.collect_results(a))


def audit_run_archive(spark: SparkSession, directory: str) -> DataFrame:
    """Completeness and the known right-count miscount, per archived run."""
    a = _archive(spark, directory)
    n_labels = len(_label_names(spark, directory))
    return archive.audit_runs(archive.collect_results(a), archive.exact_lines(a), archive.run_lines(a), n_labels)


def missing_runs(spark: SparkSession, directory: str) -> DataFrame:
    """Iteration counts of a full sweep that an experiment lacks."""
    return archive.missing_runs(archive.run_lines(_archive(spark, directory)))


def repair_run_rights(spark: SparkSession, directory: str) -> DataFrame:
    """Archived per-label right counts next to ``n - fp - fn``."""
    a = _archive(spark, directory)
    return archive.repair_rights(archive.collect_results(a), archive.exact_lines(a))

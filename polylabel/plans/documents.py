"""Language of free-text documents as a multi-label problem with one view.

The same pipeline as the genre classifier - tokens split on single spaces,
hashed term counts, IDF over all documents, one linear SVM per label,
majority vote (one view, so every vote stands alone) - applied to
``documents (doc_id, text, lang)`` with the languages as labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polylabel.operators import dataset, evaluate, features, svm
from polylabel.operators.common import reliable_checkpoint
from polylabel.sources.dumps import read_table

# Label vocabulary of the language job, in report order.
LANGUAGES = ["de", "en", "es", "fr"]


def classify_language(
    docs: DataFrame,
    languages: list[str] = LANGUAGES,
    iterations: int = 3,
    fraction: float = 0.7,
    seed: int = 11,
    scoring: str = "majority",
) -> DataFrame:
    """Per-language error metrics on the held-out documents.

    ``docs``: ``doc_id, text, lang``.  Every document is an example; one whose
    language is outside ``languages`` is a negative for all of them.
    """
    labels = list(enumerate(languages))
    label_ids = [i for i, _ in labels]
    lang_idx = F.create_map(*[x for i, name in labels for x in (F.lit(name), F.lit(i).cast("bigint"))])
    base = docs.select(
        F.col("doc_id").cast("string").alias("entity_id"),
        F.regexp_replace("text", "\n", " ").alias("text"),
        F.element_at(lang_idx, F.col("lang")).alias("_l"),
    )
    # Texts are hashed once; all that follows reads one row of numbers per document.
    terms = reliable_checkpoint(features.pack_plot_terms(base))
    examples = base.select(
        "entity_id",
        F.when(F.col("_l").isNull(), F.array().cast("array<bigint>")).otherwise(F.array("_l")).alias("labels"),
    )
    split = reliable_checkpoint(dataset.split_examples(examples, fraction, seed))
    feats = features.pack_tfidf(terms, split.count()).select(F.lit("text").alias("view"), "*")
    train = split.filter(F.col("split") == "train").select(
        "entity_id", "labels", F.count(F.lit(1)).over(Window.partitionBy("entity_id")).alias("copies"))
    test = split.filter(F.col("split") == "test").select("entity_id", "labels")
    # A document's side depends on its id alone, so features need no join to find it.
    side = lambda name: dataset.split_examples(feats, fraction, seed).filter(F.col("split") == name).drop("split")
    wide = svm.train_linear_svms(side("train"), train, label_ids, iterations)
    m = svm.margins(svm.unpacked(side("test")), wide, label_ids)
    votes = evaluate.vote_grid(test, ["text"], m, label_ids)
    scores = reliable_checkpoint(evaluate.average_votes(votes, test))
    summary = evaluate.summarize(evaluate.error_flags(scores, scoring), labels)
    return summary.filter(F.col("label") != "Total").select(
        "label", "fp", "fp_rate", "fn", "fn_rate", "n_wrong", "wrong_rate", "n_right", "right_rate"
    )


def classify_documents_language(spark: SparkSession, directory: str) -> DataFrame:
    """How well a document's text predicts its language (de, en, es, fr)."""
    return classify_language(read_table(spark, directory, "documents"))

"""Sizing estimates against exact counts on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from polylabel.functions.expressions import term_bucket
from polylabel.operators import features
from polylabel.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def d(spark):
    return jobs.genre_data(spark, data_dir("sf0.01"))


def _close(est, exact):
    return exact < 100 and est == exact or exact >= 100 and abs(est - exact) <= 0.05 * exact


def test_entities_per_view(spark, d):
    est = {r["grp"]: r["est_distinct"] for r in jobs.approx_entities_per_view(spark, data_dir("sf0.01")).collect()}
    exact = {
        "plot": d.plot_records.select("entity_id").distinct().count(),
        "keywords": d.keyword_pairs.select("entity_id").distinct().count(),
        "actors": d.cast_pairs.select("entity_id").distinct().count(),
    }
    for r in d.encoded_labels.groupBy("label").agg(F.countDistinct("entity_id").alias("n")).collect():
        exact[f"label:{r['label']}"] = r["n"]
    assert set(est) == {"plot", "keywords", "actors"} | {f"label:{n}" for _, n in d.labels}
    for grp, value in est.items():
        assert _close(value, exact.get(grp, 0)), (grp, value, exact.get(grp, 0))


def test_frequent_keywords(spark, d):
    pairs = d.keyword_pairs
    m = pairs.count()
    exact = {r["tag"]: r["count"] for r in pairs.groupBy("tag").count().collect()}
    got = {r["tag"]: r["est_count"] for r in jobs.approx_keyword_counts(spark, data_dir("sf0.01")).collect()}
    for tag, n in exact.items():
        if n >= m / 1000:
            assert tag in got
    for tag, est in got.items():
        assert exact[tag] >= m / 2000
        assert exact[tag] - m / 10000 <= est <= exact[tag]


def test_plot_token_statistics(spark, d):
    row = jobs.approx_distinct_plot_buckets(spark, data_dir("sf0.01")).first()
    tokens = features.record_tokens(d.plot_records)
    assert row["n_tokens"] == tokens.count()
    distinct_tokens = tokens.select("token").distinct().count()
    distinct_buckets = tokens.select(term_bucket(F.col("token")).alias("b")).distinct().count()
    assert _close(row["est_distinct_tokens"], distinct_tokens)
    assert _close(row["est_distinct_buckets"], distinct_buckets)

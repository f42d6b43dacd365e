"""Tokens, hashed buckets, IDF and tag features on hand cases."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from polylabel.functions import term_hashes
from polylabel.functions.expressions import format_rate, term_bucket, tokenize
from polylabel.operators import features


def test_buckets_match_java_string_hash(spark):
    cases = {"love": 182130, "murder": 413703, "independent-film": 867319, "Amélie": 429899,
             "Aa": 2112, "BB": 2112, "": 0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["b"] for r in df.select("t", term_bucket("t").alias("b")).collect()}
    assert got == cases


def test_bucket_of_character_above_bmp_uses_surrogates(spark):
    term = "a\U0001F600b"
    units = [int.from_bytes(term.encode("utf-16-be")[i:i + 2], "big") for i in range(0, 8, 2)]
    h = 0
    for u in units:
        h = (31 * h + u) % (1 << 20)
    df = spark.createDataFrame([(term,)], "t string")
    assert df.select(term_bucket("t")).first()[0] == h


def test_counted_buckets_equal_those_of_single_terms(spark, monkeypatch):
    # Made-up texts: empty tokens, characters of one to four bytes, trailing spaces, no token at all.
    texts = ["a  b a ", " x", "", "   ", None, "Am\u00e9lie \u4e2d\u6587 a\U0001F600b \U0001F600", "love murder love", "\u00e9"] * 3
    monkeypatch.setattr(term_hashes, "CHUNK_BYTES", 16)
    records = spark.createDataFrame([(f"e{i % 5}", t) for i, t in enumerate(texts)], "entity_id string, text string")
    counted = lambda rows: sorted(map(tuple, rows.collect()), key=repr)
    plain = lambda terms, term: counted(terms.groupBy("entity_id", term_bucket(term).alias("b")).agg(F.count("*").cast("double")))
    assert counted(features.hash_plot_terms(records)) == plain(features.record_tokens(records), "token")
    assert counted(features.hash_tags(records.dropna(), "text")) == plain(records.dropna(), "text")
    batch = pa.RecordBatch.from_pydict({"entity_id": [f"e{i}" for i in range(len(texts))], "text": texts})
    (first, *others) = term_hashes.count_buckets(1 << 20, False)(iter([batch]))
    assert others  # several chunks
    assert sum(b["bucket"].null_count for b in [first, *others]) == 3


def test_packed_terms_equal_single_ones(spark):
    # Made-up texts of 7 titles and of a missing one; each title has several, in other batches too.
    texts = [(None if i % 8 == 7 else f"e{i % 8}", f"a b{i % 5} \u00e9 a" if i % 9 else " ") for i in range(200)]
    records = spark.createDataFrame(texts, "entity_id string, text string").repartition(3)
    cells = lambda rows: sorted(map(tuple, rows.collect()), key=repr)
    long = lambda rows: rows.select("entity_id", F.explode(F.arrays_zip("buckets", "values")).alias("f")).select("entity_id", "f.*")
    tf = features.hash_plot_terms(records)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        packed = features.pack_plot_terms(records)
        assert packed.count() == 8
        assert cells(long(packed)) == cells(tf)
        found, expected = cells(long(features.pack_tfidf(packed, 9))), cells(features.tfidf(tf, features.fit_idf(tf, 9)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in expected])


def test_tokens(spark):
    df = spark.createDataFrame([("a  b ",), (" ",), ("Love, love",), (" a",)], "t string")
    got = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert got == [["a", "", "b"], [], ["Love,", "love"], ["", "a"]]


def test_idf_and_min_df(spark):
    # Three made-up documents: [a, b], [a], [c].
    records = spark.createDataFrame(
        [("d1", "f", 1, "a b"), ("d2", "f", 2, "a"), ("d3", "f", 3, "c")],
        "entity_id string, file string, line_no bigint, text string",
    )
    tf = features.hash_plot_terms(records)
    idf = {r["bucket"]: r["idf"] for r in features.fit_idf(tf, 3).collect()}
    b = {t: spark.range(1).select(term_bucket(F.lit(t))).first()[0] for t in "abc"}
    assert idf[b["a"]] == pytest.approx(math.log(4 / 3))
    assert idf[b["b"]] == pytest.approx(math.log(2))
    fitted = features.fit_idf(tf, 3)
    vals = {(r["entity_id"], r["bucket"]): r["value"] for r in features.tfidf(tf, fitted, min_df=2).collect()}
    assert vals[("d3", b["c"])] == 0.0
    assert vals[("d1", b["a"])] == pytest.approx(math.log(4 / 3))


def test_packed_terms_below_min_df_weigh_nothing(spark):
    # Three made-up documents: only "a" is found in two of them.
    records = spark.createDataFrame([("d1", "a b"), ("d2", "a"), ("d3", "c c")], "entity_id string, text string")
    packed = features.pack_tfidf(features.pack_plot_terms(records), 3, min_df=2).collect()
    assert {r["entity_id"]: sorted(r["values"]) for r in packed} == {
        "d1": [0.0, pytest.approx(math.log(4 / 3))], "d2": [pytest.approx(math.log(4 / 3))], "d3": [0.0]}


def test_tag_counts_and_flags(spark):
    pairs = spark.createDataFrame([("e", "x"), ("e", "x"), ("e", "Aa"), ("e", "BB")], "entity_id string, tag string")
    counts = {r["bucket"]: r["value"] for r in features.hash_tags(pairs).collect()}
    assert counts[2112] == 2.0 and sum(counts.values()) == 4.0
    flags = features.binary_tags(features.hash_tags(pairs)).collect()
    assert {r["value"] for r in flags} == {1.0}


def test_rates_round_half_up(spark):
    df = spark.createDataFrame([(1, 128), (1, 3), (2, 3), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(format_rate(F.col("a"), F.col("b"))).collect()]
    assert got == ["0.007813", "0.333333", "0.666667", None]

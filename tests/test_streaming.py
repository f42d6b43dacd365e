"""Streaming ingestion on made-up dump lines: a marker that arrives after the
lines it opens, a person carried across batches, and a restart."""

from __future__ import annotations

from polylabel.plans.classify import GenreData, predict_unlabelled
from polylabel.sources import dumps, parsers
from polylabel.streaming import ingest, predict

TAB = "\t"


def _write(spark, rows, path, schema=ingest.LINE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def test_genre_pairs_with_late_marker_and_restart(spark, tmp_out):
    # Made-up genre dump lines of two files.
    a = ["junk\tnot data", dumps.GENRE_MARKER, "", f"A (1){TAB}Drama", f"B (2){TAB}{TAB}War",
         "-" * 77, dumps.FOOTER_HEADING, f"Z (9){TAB}Comedy"]
    b = [dumps.GENRE_MARKER, f"C (3){TAB}Horror", "heading only"]
    rows = [("a", i + 1, v) for i, v in enumerate(a)] + [("b", i + 1, v) for i, v in enumerate(b)]
    src, state = f"{tmp_out}/src", f"{tmp_out}/state"
    late = [r for r in rows if r[2] != dumps.GENRE_MARKER]
    marks = [r for r in rows if r[2] == dumps.GENRE_MARKER]
    _write(spark, late, f"{src}/chunk=0")
    ingest.ingest_pairs(ingest.read_line_stream(spark, src, files_per_batch=1), state).awaitTermination()
    assert ingest.current_pairs(spark, state).count() == 0
    _write(spark, marks, f"{src}/chunk=1")
    ingest.ingest_pairs(ingest.read_line_stream(spark, src, files_per_batch=1), state).awaitTermination()
    got = sorted(tuple(r) for r in ingest.current_pairs(spark, state).collect())
    assert got == [("a", 4, "A (1)", "Drama"), ("a", 5, "B (2)", "War"), ("b", 2, "C (3)", "Horror")]


def test_cast_carry_across_batches(spark, tmp_out):
    # A made-up cast list; the footer rule ends one batch and its heading
    # starts the next.
    lines = ["Name\t\t\tTitles", "----" + TAB * 3 + "------", f"Doe, Jan{TAB}Alpha (2001)", f"{TAB}{TAB}Beta (2002)",
             "", f"{TAB}{TAB}Gamma (2003)", f"Roé, Kim{TAB}Delta (2004)  (voice)", "-" * 77,
             dumps.FOOTER_HEADING, f"After, Footer{TAB}Omega (2009)"]
    rows = [("c", i + 1, v.encode("latin-1")) for i, v in enumerate(lines)]
    src, state = f"{tmp_out}/src", f"{tmp_out}/state"
    cuts = [(0, 3), (3, 5), (5, 8), (8, 10)]
    for k, (lo, hi) in enumerate(cuts):
        _write(spark, rows[lo:hi], f"{src}/chunk={k}", ingest.CAST_LINE_SCHEMA)
        if k in (1, 3):
            stream = ingest.read_line_stream(spark, src, ingest.CAST_LINE_SCHEMA, files_per_batch=1)
            ingest.ingest_cast(stream, state, block_lines=2).awaitTermination()
    got = sorted((r["line_no"], r["tag"], r["entity_id"]) for r in ingest.current_cast_pairs(spark, state).collect())
    batch = spark.createDataFrame(rows, ingest.CAST_LINE_SCHEMA)
    expected = sorted(
        (r["line_no"], r["tag"], r["entity_id"])
        for r in parsers.flatten_cast_list(dumps.strip_header(dumps.decode_latin1(batch), dumps.CAST_MARKER)).collect()
    )
    assert got == expected
    assert got == [(3, "Doe, Jan", "Alpha (2001)"), (4, "Doe, Jan", "Beta (2002)"), (6, "Doe, Jan", "Gamma (2003)"),
                   (7, "Roé, Kim", "Delta (2004)")]


def test_predictions_follow_the_entries(spark, tmp_out):
    # A made-up catalogue: titles about ships are Drama, those about jokes Comedy; E, F and G have no label.
    plots = [("A", "ship sea"), ("B", "ship port"), ("C", "joke laugh"), ("D", "joke fun"), ("E", "ship sea"), ("F", ""),
             ("F", "joke laugh fun"), ("G", "ship")]
    keywords = [("A", "ship"), ("B", "ship"), ("C", "joke"), ("D", "joke"), ("E", "ship"), ("F", "joke")]
    cast = [("A", "Ann"), ("B", "Ann"), ("C", "Bob"), ("D", "Bob"), ("E", "Bob"), ("E", "Ann"), ("E", "Ann"), ("F", "Bob")]
    data = GenreData(spark, None, None, None, None, spark.createDataFrame([(4, "Comedy"), (1, "Drama")], "label_idx bigint, label string"))
    number = lambda rows: [("x", i, *row) for i, row in enumerate(rows)]
    data.plot_records = spark.createDataFrame(number(plots), predict.RECORD_SCHEMA)
    data.keyword_pairs = spark.createDataFrame(number(keywords), predict.TAG_SCHEMA)
    data.cast_pairs = spark.createDataFrame(number(cast), predict.TAG_SCHEMA)
    data.genre_pairs = spark.createDataFrame([("A", "Drama"), ("B", "Drama"), ("C", "Comedy"), ("D", "Comedy")], "entity_id string, label string")
    predict.save_models(data, f"{tmp_out}/models", iterations=5)
    folders = {view: f"{tmp_out}/{view}" for view in ("plot", "keywords", "actors")}

    def arrive(part, **rows):
        for view, found in rows.items():
            found.coalesce(2).write.parquet(f"{folders[view]}/part={part}")
        entries = predict.read_entries(spark, folders, files_per_batch=1)
        predict.predict_arriving(entries, f"{tmp_out}/models", f"{tmp_out}/state").awaitTermination()
        return {r.entity_id: (r.labels, r.scores) for r in predict.current_predictions(spark, f"{tmp_out}/state").collect()}

    # at first, E has one of three cast entries and F has no keyword
    first = arrive(0, plot=data.plot_records, keywords=data.keyword_pairs.filter("entity_id <> 'F'"),
                   actors=data.cast_pairs.filter("line_no < 5"))
    assert first == {"E": (["Drama"], [2 / 3, 1 / 3])}
    last = arrive(1, keywords=data.keyword_pairs.filter("entity_id = 'F'"), actors=data.cast_pairs.filter("line_no >= 5"))
    assert last == {"E": (["Drama"], [1.0, 0.0]), "F": (["Comedy"], [0.0, 1.0])}
    assert last == {r.entity_id: (r.labels, r.scores) for r in predict_unlabelled(data, iterations=5).collect()}


def test_weights_in_several_blocks_predict_the_same(spark):
    terms = spark.createDataFrame([("plot", "A", 1), ("plot", "A", 2), ("actors", "A", 1), ("plot", "B", 1), ("actors", "B", None)],
                                  "view string, entity_id string, bucket int")
    weights = spark.createDataFrame([("plot", 1, -1.0, 2.0), ("plot", 2, 3.0, -1.0), ("actors", 1, 1.0, -1.0)],
                                    "view string, bucket int, w_0 double, w_1 double")
    for size in (1 << 20, 64):
        found = predict.running_predictions(terms, weights, ["plot", "actors"], ["x", "y"], size)
        assert {r.entity_id: (r.labels, r.scores) for r in found.collect()} == {"A": (["x"], [1.0, 0.5]), "B": ([], [0.0, 0.5])}

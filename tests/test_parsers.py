"""Hand cases for the dump readers and parsers, including records and name
carries that cross block boundaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from polylabel.sources import dumps, parsers

TAB = "\t"


def lines_df(spark, rows, file="f"):
    return spark.createDataFrame([(file, i + 1, r) for i, r in enumerate(rows)], "file string, line_no bigint, line string")


# A made-up plot dump: merged summaries, trailing white space and carriage
# returns, an empty 'PL:' line, and a last record with no separator after it.
PLOT = [
    "SUMMARIES LIST",
    "-" * 79,
    "MV: Alpha (2001)",
    "",
    "PL: a robot loves",
    "PL: a robot  \r",
    "",
    "BY: someone",
    "",
    "PL: second summary",
    "-" * 79,
    "MV: Beta (2002)",
    "PL: war story\t",
    "PL:",
    "-" * 79,
    "MV: Gamma (2003)",
    "PL: last record",
]


def test_plot_records_merge_summaries_and_keep_last(spark):
    data = dumps.strip_header(lines_df(spark, PLOT), dumps.PLOT_MARKER)
    for block in (1, 2, 3, 1 << 15):
        got = sorted((r["entity_id"], r["text"], r["line_no"]) for r in parsers.assemble_plot_records(data, block).collect())
        assert got == [
            ("Alpha (2001)", "a robot loves a robot second summary ", 3),
            ("Beta (2002)", "war story  ", 12),
            ("Gamma (2003)", "last record ", 16),
        ], block


def test_record_numbers_do_not_depend_on_blocks_or_partitions(spark):
    data = dumps.strip_header(lines_df(spark, PLOT), dumps.PLOT_MARKER).repartition(5)
    def numbers(block):
        return sorted((r["line_no"], r["record_no"]) for r in parsers.number_plot_records(data, block).collect())

    ref = numbers(1 << 15)
    for block in (1, 2, 4):
        assert numbers(block) == ref
    assert ref[:3] == [(3, 1), (4, 1), (5, 1)] and ref[-1] == (17, 3)


def test_header_and_footer(spark):
    # Made-up genre lines around a marker, a false footer rule and a real footer.
    rows = ["junk", "8: THE GENRES LIST", "=====", "", f"A (1){TAB}{TAB}Drama", "-" * 77, "not footer",
            f"B (2){TAB}Comedy", "-" * 77, "SUBMITTING UPDATES", f"C (3){TAB}War"]
    data = dumps.strip_header(lines_df(spark, rows), dumps.GENRE_MARKER)
    assert [r["line_no"] for r in data.orderBy("line_no").collect()] == [3, 4, 5, 6, 7, 8]
    pairs = parsers.parse_pairs(data, "label").orderBy("line_no").collect()
    assert [(r["entity_id"], r["label"]) for r in pairs] == [("A (1)", "Drama"), ("B (2)", "Comedy")]


def test_file_without_marker_yields_nothing(spark):
    data = dumps.strip_header(lines_df(spark, ["a", "b"]), dumps.GENRE_MARKER)
    assert data.count() == 0


# A made-up grouped cast list: roles and billing after a title, a name carried
# down, a Latin-1 accent, and a name alone on its line.
CAST = [
    "----" + TAB * 3 + "------",
    f"Doe, Jan{TAB}Alpha (2001)  [Pilot]  <1>",
    f"{TAB}{TAB}{TAB}Beta (2002)",
    "",
    f"Roé, Kim{TAB}{TAB}Alpha (2001)",
    "Poe, Lee",
    f"{TAB}Gamma (2003)",
    f"{TAB}Delta (2004)  (voice)",
]


def test_cast_carry_crosses_blocks(spark):
    latin1 = spark.createDataFrame(
        [("c", i + 1, r.encode("latin-1")) for i, r in enumerate(CAST)], "file string, line_no bigint, line binary"
    )
    data = dumps.strip_header(dumps.decode_latin1(latin1), dumps.CAST_MARKER)
    expected = [
        (2, "Doe, Jan", "Alpha (2001)"),
        (3, "Doe, Jan", "Beta (2002)"),
        (5, "Roé, Kim", "Alpha (2001)"),
        (7, "Poe, Lee", "Gamma (2003)"),
        (8, "Poe, Lee", "Delta (2004)"),
    ]
    for block in (1, 2, 3, 1 << 15):
        got = sorted((r["line_no"], r["tag"], r["entity_id"]) for r in parsers.flatten_cast_list(data, block).collect())
        assert got == expected, block


def test_cast_initial_carry(spark):
    data = lines_df(spark, [f"{TAB}Alpha (2001)", "Zed", f"{TAB}Beta (2002)"], file="c")
    init = spark.createDataFrame([("c", "Carried, Name")], "file string, carry string")
    got = sorted((r["tag"], r["entity_id"]) for r in parsers.flatten_cast_list(data, 2, init).collect())
    assert got == [("Carried, Name", "Alpha (2001)"), ("Zed", "Beta (2002)")]


def test_plot_text_lines_round_trip(spark):
    # Made-up plot lines, including a second ':::' and a line with no text.
    rows = spark.createDataFrame(
        [("p", 1, "A:::one two "), ("p", 2, "B:::x:::y"), ("p", 3, "C:::"), ("p", 4, "D:::   ")],
        "file string, line_no bigint, line string",
    )
    got = sorted((r["entity_id"], r["text"]) for r in parsers.parse_plot_text_lines(rows).collect())
    assert got == [("A", "one two "), ("B", "x"), ("D", "   ")]
    assert [r["line_no"] for r in parsers.bad_plot_lines(rows).collect()] == [3]


def test_sample_is_repeatable_and_validated(spark):
    import pytest

    data = lines_df(spark, [str(i) for i in range(200)])
    a = sorted(r["line_no"] for r in dumps.sample_lines(data, 0.3).collect())
    b = sorted(r["line_no"] for r in dumps.sample_lines(data.repartition(7), 0.3).collect())
    assert a == b and 20 < len(a) < 100
    assert dumps.sample_lines(data, 1.0).count() == 200
    with pytest.raises(ValueError):
        dumps.sample_lines(data, 0.0)
    with pytest.raises(ValueError):
        dumps.sample_lines(data, 1.5)
    assert F is not None


def test_text_lines_numbered_across_blocks(spark, tmp_out):
    import os

    # A made-up text file with carriage returns inside some lines; small
    # read blocks force the file into several splits.
    lines = [f"line {i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 3001)]
    with open(os.path.join(tmp_out, "a.txt"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r["line_no"], r["line"]) for r in dumps.read_text_lines(spark, tmp_out).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_gzip_round_trip(spark, tmp_out):
    # Made-up lines, including blank ones at the end.
    rows = [("d/x.list", i + 1, v) for i, v in enumerate(["a", "", "b\tc", "", ""])]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    dumps.write_line_files(df, tmp_out + "/gz", "gzip")
    back = dumps.read_text_lines(spark, tmp_out + "/gz")
    got = sorted((r["line_no"], r["line"]) for r in back.collect())
    assert got == [(n, v) for _, n, v in rows]
    assert all(r["file"].endswith(".gz") for r in back.collect())


def test_latin1_files_read_back_byte_for_byte(spark, tmp_out):
    from polylabel.sources import dumps

    every_byte = bytes(b for b in range(256) if b != 10)
    raw = [("lists/a+b c.list", i + 1, line) for i, line in enumerate(
        [b"caf\xe9\t\t(1990)  ", b"", every_byte, b"\x85\r", *[b"line %d \xdf" % i for i in range(3000)], b""])]
    raw.append(("lists/other.list", 1, b"\xfc"))
    dumps.write_line_files(spark.createDataFrame(raw, "file string, line_no int, line binary"), tmp_out)
    expected = sorted((f, n, line.decode("latin-1")) for f, n, line in raw)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for block in (before, "4096"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        try:
            lines = dumps.read_text_lines(spark, tmp_out, encoding="ISO-8859-1")
            found = lines.select(dumps.source_file(lines.file), "line_no", "line").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted(map(tuple, found)) == expected

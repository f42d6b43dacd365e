"""Readers for raw list dumps kept as line tables.

A line table has the columns ``file string, line_no bigint, line string``:
one row per line of a source file, ``line_no`` 1-based within the file, the
line without its newline.  Every dump file has a preamble before a marker
line and (except plot files) a footer that starts at a line of 77 dashes
directly followed by ``SUBMITTING UPDATES``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.functions.expressions import repeatable_draw
from polylabel.operators.common import checked_broadcast

# Marker line that opens the data section of each dump, as written in the files.
PLOT_MARKER = "-" * 79
CAST_MARKER = "----\t\t\t------"
KEYWORD_MARKER = "8: THE KEYWORDS LIST"
GENRE_MARKER = "8: THE GENRES LIST"

# The footer starts at a rule of 77 dashes whose next line is this heading.
FOOTER_RULE = "-" * 77
FOOTER_HEADING = "SUBMITTING UPDATES"

DUMP_MARKERS = {
    "plot": PLOT_MARKER,
    "cast": CAST_MARKER,
    "keywords": KEYWORD_MARKER,
    "genres": GENRE_MARKER,
}

LINE_COLUMNS = ["file", "line_no", "line"]


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def decode_latin1(lines: DataFrame, column: str = "line") -> DataFrame:
    """Decode a binary ``column`` from ISO-8859-1 into a string column.

    Text readers copy bytes and assume UTF-8; Latin-1 input must be decoded
    explicitly.  A column that is already a string is left alone.
    """
    if dict(lines.dtypes)[column] == "string":
        return lines
    return lines.withColumn(column, F.decode(F.col(column), "ISO-8859-1"))


def section_bounds(lines: DataFrame, marker: str) -> DataFrame:
    """Per file: ``start`` (line_no of the first marker line) and ``stop``
    (line_no where the footer starts, null when there is no footer).

    One pass finds all landmark lines (the equality filter reaches the Parquet
    reader) and leaves one small row per file.
    """
    at = lambda landmark: F.when(F.col("line") == landmark, F.col("line_no"))
    found = lines.filter(F.col("line").isin(marker, FOOTER_RULE, FOOTER_HEADING)).groupBy("file").agg(
        F.min(at(marker)).alias("start"),
        F.collect_set(at(FOOTER_RULE)).alias("rules"),
        F.collect_set(at(FOOTER_HEADING) - 1).alias("before_headings"),
    )
    footers = F.filter(F.array_intersect("rules", "before_headings"), lambda line_no: line_no > F.col("start"))
    return found.filter(F.col("start").isNotNull()).select("file", "start", F.array_min(footers).alias("stop"))


def strip_header(lines: DataFrame, marker: str) -> DataFrame:
    """Keep the data lines of every file: after its marker, before its footer.

    A file without its marker yields nothing.  Comparison is exact.
    """
    bounds = checked_broadcast(section_bounds(lines, marker))
    data = lines.join(bounds, "file").filter(
        (F.col("line_no") > F.col("start")) & (F.col("stop").isNull() | (F.col("line_no") < F.col("stop")))
    )
    return data.select(*lines.columns)


def strip_list_header(dumps: dict[str, DataFrame]) -> DataFrame:
    """Data lines of several dumps in one table ``dump, file, line_no, line``.

    ``dumps`` maps a dump name (``plot``, ``cast``, ``keywords``, ``genres``)
    to its line table; cast lines must already be decoded.
    """
    parts = [
        strip_header(df.select(*LINE_COLUMNS), DUMP_MARKERS[name]).select(F.lit(name).alias("dump"), *LINE_COLUMNS)
        for name, df in dumps.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_lines(lines: DataFrame, rate: float, seed: int = 5) -> DataFrame:
    """Repeatable sample of lines without replacement.

    A line is kept when ``u(seed, file || ':' || line_no) < rate``.  The draw
    depends only on the line's identity, so the sample does not change with
    partitioning, and the filter sits directly on the scan.
    """
    if not (0.0 < float(rate) <= 1.0):
        raise ValueError(f"sampling rate must be in (0, 1], got {rate}")
    if float(rate) == 1.0:
        return lines
    key = F.concat_ws(":", F.col("file"), F.col("line_no").cast("string"))
    return lines.filter(repeatable_draw(seed, key) < F.lit(float(rate)))


def read_text_lines(spark: SparkSession, paths: str | list[str], recursive: bool = True,
                    encoding: str = "UTF-8") -> DataFrame:
    """Read text files (plain or gzip-compressed) into a line table
    ``file, line_no, line``.

    Compression is recognised from the file name.  A file may be split into
    several blocks read by different tasks (a gzip file is one block).
    Within a block, ``monotonically_increasing_id`` grows in read order; each
    block's line count goes into a small per-block table whose running sum
    over the file gives the block's first line number.  Lines are split at
    '\n' only, so a '\r' inside a line stays.

    The reader passes a line's bytes on as they are; with an ``encoding`` other
    than UTF-8 (one where the byte 0x0A only ends lines, such as ISO-8859-1) they
    are decoded before anything else sees the text.

    ``file`` is the path the line was read from.
    """
    from pyspark.sql import Window

    line = F.col("value") if encoding == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", str(recursive).lower())
        .text(paths)
        .select(
            line.alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )
    with_pos = raw.withColumn("_pos", F.monotonically_increasing_id())
    blocks = with_pos.groupBy("file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return with_pos.join(checked_broadcast(offsets), ["file", "_block"]).select(
        "file", (F.col("_off") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line"
    )


def write_line_files(lines: DataFrame, path: str, compression: str = "none") -> None:
    """Write a line table as text, one folder ``file=<name>`` per source file,
    lines in ``line_no`` order, each ending with a newline.  Binary lines are
    written as their bytes."""
    (
        lines.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", F.col("line").cast("string"))
        .write.mode("overwrite")
        .option("compression", compression)
        .option("lineSep", "\n")
        .partitionBy("file")
        .text(path)
    )


def source_file(path: Column) -> Column:
    """The source file's name, given the path of a file that ``write_line_files`` wrote.

    The writer escapes the name in the folder, and the path escapes that again;
    a plus sign is itself, not a space.
    """
    unescape = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return unescape(unescape(F.regexp_extract(path, r"/file=([^/]+)/[^/]+$", 1)))

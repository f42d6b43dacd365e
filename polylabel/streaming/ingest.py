"""Structured Streaming ingestion of list dumps.

Lines arrive as files of ``file, line_no, line`` rows, in any number of
micro-batches.  Each batch is handled with ``foreachBatch`` and writes only
to folders named after its batch id (overwriting them), so a batch that is
replayed after a stop rewrites the same output instead of adding to it; the
stream's checkpoint records which input files each batch took.

Genre (and keyword) pairs: a pair line's position in its file's data
section may be unknown when it arrives - the marker can come later.  So
every batch appends the parseable pair lines (``candidates``) and the few
landmark lines (marker, footer rule, footer heading); the current pairs
table is the candidates inside the sections the landmarks define.

Cast pairs: lines of a file arrive in order, and a credit line needs the
person named on an earlier line, perhaps in an earlier batch.  A small
per-file state (section phase, carried name, a pending footer rule) is
written with every batch and read by the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polylabel.sources import dumps, parsers

LINE_SCHEMA = "file string, line_no bigint, line string"
CAST_LINE_SCHEMA = "file string, line_no bigint, line binary"
PAIR_SCHEMA = "file string, line_no bigint, entity_id string, {value} string"
CAST_PAIR_SCHEMA = "file string, line_no bigint, tag string, entity_id string"
CAST_STATE_SCHEMA = "file string, phase string, carry string, pending_rule bigint"


def read_line_stream(spark: SparkSession, source_dir: str, schema: str = LINE_SCHEMA,
                     files_per_batch: int | None = None) -> DataFrame:
    """A streaming line table over the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select("file", "line_no", "line")


def _run(stream: DataFrame, handler, state_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state_dir}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# -- pairs with a marker that may arrive late ----------------------------------------------

def ingest_pairs(stream: DataFrame, state_dir: str, marker: str = dumps.GENRE_MARKER, value: str = "label",
                 available_now: bool = True) -> StreamingQuery:
    """Start ingesting pair lines; see ``current_pairs`` for the table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("line").isin(marker, dumps.FOOTER_RULE, dumps.FOOTER_HEADING)).write.mode(
            "overwrite").parquet(f"{state_dir}/landmarks/batch={batch_id}")
        parsers.parse_pairs(batch, value).write.mode("overwrite").parquet(f"{state_dir}/candidates/batch={batch_id}")
        batch.unpersist()

    return _run(stream, handle, state_dir, available_now)


def current_pairs(spark: SparkSession, state_dir: str, marker: str = dumps.GENRE_MARKER,
                  value: str = "label") -> DataFrame:
    """The pairs table now: candidates that lie in their file's data section."""
    landmarks = spark.read.schema(LINE_SCHEMA + ", batch bigint").parquet(f"{state_dir}/landmarks")
    candidates = spark.read.schema(PAIR_SCHEMA.format(value=value) + ", batch bigint").parquet(
        f"{state_dir}/candidates")
    bounds = dumps.section_bounds(landmarks.select(*dumps.LINE_COLUMNS), marker)
    inside = candidates.dropDuplicates(["file", "line_no"]).join(bounds, "file").filter(
        (F.col("line_no") > F.col("start")) & (F.col("stop").isNull() | (F.col("line_no") < F.col("stop"))))
    return inside.select("file", "line_no", "entity_id", value)


# -- cast pairs with a carried name -----------------------------------------------------------

def _previous_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    try:
        states = spark.read.schema(CAST_STATE_SCHEMA + ", batch bigint").parquet(f"{state_dir}/state")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # no batch has written state yet
        return spark.createDataFrame([], CAST_STATE_SCHEMA)
    earlier = states.filter(F.col("batch") < batch_id)
    latest = earlier.groupBy("file").agg(F.max("batch").alias("batch"))
    return earlier.join(latest, ["file", "batch"]).select("file", "phase", "carry", "pending_rule")


def ingest_cast(stream: DataFrame, state_dir: str, block_lines: int = parsers.DEFAULT_BLOCK_LINES,
                available_now: bool = True) -> StreamingQuery:
    """Start ingesting cast lines (ISO-8859-1 bytes); lines of a file must
    arrive in ``line_no`` order.  See ``current_cast_pairs`` for the table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = dumps.decode_latin1(batch).persist()
        prev = _previous_state(spark, state_dir, batch_id).persist()
        with_state = lines.join(prev, "file", "left").select(
            *dumps.LINE_COLUMNS,
            F.coalesce("phase", F.lit("pre")).alias("phase"),
            "carry",
            "pending_rule",
        )
        # Where the data section starts: after the file's first marker line.
        marks = with_state.filter((F.col("phase") == "pre") & (F.col("line") == dumps.CAST_MARKER)).groupBy(
            "file").agg(F.min("line_no").alias("_mark"))
        opened = with_state.join(marks, "file", "left").filter(
            (F.col("phase") == "data") | ((F.col("phase") == "pre") & (F.col("line_no") > F.col("_mark")))
        )
        # Where it ends: a footer rule directly followed by the heading; the
        # rule may have been the last line of the previous batch.
        rules = opened.filter(F.col("line") == dumps.FOOTER_RULE).select("file", F.col("line_no").alias("_r"))
        heads = opened.filter(F.col("line") == dumps.FOOTER_HEADING).select("file", (F.col("line_no") - 1).alias("_r"))
        in_batch = rules.join(heads, ["file", "_r"])
        pending = opened.filter(F.col("line") == dumps.FOOTER_HEADING).filter(
            F.col("pending_rule") == F.col("line_no") - 1).select("file", F.col("pending_rule").alias("_r"))
        footer = in_batch.unionByName(pending).groupBy("file").agg(F.min("_r").alias("_stop"))
        data = opened.join(footer, "file", "left").filter(F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop")))
        data = data.select("file", "line_no", "line").persist()
        initial = prev.select("file", F.coalesce("carry", F.lit("")).alias("carry"))
        carried = parsers.carry_names(data, block_lines, initial).persist()
        carried.filter(F.size("_fields") >= 2).select(
            "file", "line_no", "tag", F.col("_fields")[1].alias("entity_id")
        ).write.mode("overwrite").parquet(f"{state_dir}/pairs/batch={batch_id}")
        # New per-file state.
        last = carried.groupBy("file").agg(
            F.max(F.struct("line_no", "tag", "line")).alias("_last")
        )
        files = lines.select("file").distinct()
        new = (
            files.join(prev, "file", "left")
            .join(marks, "file", "left")
            .join(footer, "file", "left")
            .join(last, "file", "left")
            .join(lines.groupBy("file").agg(F.max("line_no").alias("_max")), "file")
            .select(
                "file",
                F.when(F.col("_stop").isNotNull() | (F.col("phase") == "done"), "done")
                .when((F.col("phase") == "data") | F.col("_mark").isNotNull(), "data")
                .otherwise("pre").alias("phase"),
                F.coalesce(F.col("_last.tag"), F.col("carry"), F.lit("")).alias("carry"),
                F.when((F.col("_last.line") == dumps.FOOTER_RULE) & (F.col("_last.line_no") == F.col("_max")),
                       F.col("_last.line_no")).alias("pending_rule"),
            )
        )
        untouched = prev.join(files, "file", "left_anti")
        new.unionByName(untouched).write.mode("overwrite").parquet(f"{state_dir}/state/batch={batch_id}")
        for df in (carried, data, prev, lines):
            df.unpersist()

    return _run(stream, handle, state_dir, available_now)


def current_cast_pairs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every cast pair emitted so far: ``file, line_no, tag, entity_id``."""
    return spark.read.schema(CAST_PAIR_SCHEMA + ", batch bigint").parquet(f"{state_dir}/pairs").select(
        "file", "line_no", "tag", "entity_id")

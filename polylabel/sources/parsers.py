"""Parsers that turn data lines of the list dumps into records and pairs.

Multi-line records (plot summaries) and grouped lists (cast) depend on line
order within a file.  A window over a whole file would run in one task, so
both are computed per block of ``block_lines`` consecutive lines, and each
block receives what it needs from earlier blocks (a separator count, a
carried name) through a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polylabel.functions.expressions import (
    CAST_FIELD_SEPARATOR,
    PAIR_FIELD_SEPARATOR,
    PLOT_FIELD_SEPARATOR,
    split_fields,
)
DEFAULT_BLOCK_LINES = 1 << 15


def _blocked(lines: DataFrame, block_lines: int) -> DataFrame:
    if block_lines <= 0:
        raise ValueError("block_lines must be positive")
    return lines.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint"))


def number_records(
    lines: DataFrame, is_separator: Column, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Assign each non-separator line to its record: ``record_no`` is 1 plus the
    number of separator lines with a smaller ``line_no`` in the same file.

    Separators get no row.  The result does not depend on input order or
    partitioning; a record may span any number of lines and blocks.
    """
    x = _blocked(lines, block_lines).withColumn("_sep", is_separator.cast("int"))
    per_block = x.groupBy("file", "_block").agg(F.sum("_sep").alias("_n_sep"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "file", "_block", F.coalesce(F.sum("_n_sep").over(before), F.lit(0)).alias("_offset")
    )
    upto = Window.partitionBy("file", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    # The join and the window share the (file, _block) partitioning: one shuffle.
    numbered = x.join(offsets, ["file", "_block"]).withColumn(
        "record_no", (F.lit(1) + F.col("_offset") + F.sum("_sep").over(upto)).cast("bigint")
    )
    return numbered.filter(F.col("_sep") == 0).drop("_block", "_sep", "_offset")


def number_plot_records(data_lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Record numbers of plot data lines; a separator is a line starting with '-'."""
    return number_records(data_lines, F.col("line").startswith("-"), block_lines)


def assemble_plot_records(data_lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One row per plot record: ``file, line_no`` (of its MV line), ``entity_id, text``.

    Lines are right-trimmed of spaces, tabs and carriage returns.  The first
    ``MV:`` line gives the title (from the fifth character on); each ``PL:``
    line adds its text from the fifth character on plus one space, in line
    order.  Records without a title or without any ``PL:`` line are dropped.
    """
    numbered = number_plot_records(data_lines, block_lines)
    t = numbered.select(
        "file", "line_no", "record_no", F.regexp_replace("line", r"[ \t\r]+$", "").alias("t")
    )
    t = t.filter(F.col("t").startswith("MV:") | F.col("t").startswith("PL:"))
    is_mv = F.col("t").startswith("MV:")
    rest = F.substring(F.col("t"), 5, 1 << 30)
    records = t.groupBy("file", "record_no").agg(
        F.min(F.when(is_mv, F.struct(F.col("line_no").alias("n"), rest.alias("v")))).alias("mv"),
        F.collect_list(
            F.when(~is_mv, F.struct(F.col("line_no").alias("n"), F.concat(rest, F.lit(" ")).alias("v")))
        ).alias("pl"),
    )
    return records.filter(F.col("mv").isNotNull() & (F.size("pl") > 0)).select(
        "file",
        F.col("mv.n").alias("line_no"),
        F.col("mv.v").alias("entity_id"),
        F.array_join(F.sort_array("pl")["v"], "").alias("text"),
    )


def render_plot_lines(records: DataFrame) -> DataFrame:
    """Normalised plot listing: ``title:::text`` per record, text unchanged."""
    return records.select(
        "file", "line_no", F.concat(F.col("entity_id"), F.lit(PLOT_FIELD_SEPARATOR), F.col("text")).alias("line")
    )


def parse_plot_text_lines(lines: DataFrame) -> DataFrame:
    """Read ``title:::text`` lines back: split at every ':::', drop trailing empty
    fields, keep lines with two or more fields; later fields are dropped."""
    f = split_fields(F.col("line"), PLOT_FIELD_SEPARATOR)
    return (
        lines.withColumn("_f", f)
        .filter(F.size("_f") >= 2)
        .select("file", "line_no", F.col("_f")[0].alias("entity_id"), F.col("_f")[1].alias("text"))
    )


def parse_pairs(data_lines: DataFrame, value_name: str, key_field: int = 0) -> DataFrame:
    """Pairs from tab-separated lines: split at runs of tabs, drop trailing empty
    fields, keep lines with two or more fields.

    ``entity_id`` is field ``key_field`` (0-based) and the value is the other of
    the first two fields; later fields are dropped.  Values are exact.
    """
    f = split_fields(F.col("line"), PAIR_FIELD_SEPARATOR)
    other = 1 - key_field
    return (
        data_lines.withColumn("_f", f)
        .filter(F.size("_f") >= 2)
        .select(
            "file",
            "line_no",
            F.col("_f")[key_field].alias("entity_id"),
            F.col("_f")[other].alias(value_name),
        )
    )


def bad_pair_lines(data_lines: DataFrame) -> DataFrame:
    """Lines that ``parse_pairs`` drops: fewer than two tab-separated fields."""
    return data_lines.filter(F.size(split_fields(F.col("line"), PAIR_FIELD_SEPARATOR)) < 2)


def bad_plot_lines(lines: DataFrame) -> DataFrame:
    """Normalised plot lines that ``parse_plot_text_lines`` drops."""
    return lines.filter(F.size(split_fields(F.col("line"), PLOT_FIELD_SEPARATOR)) < 2)


def carry_names(
    lines: DataFrame,
    block_lines: int = DEFAULT_BLOCK_LINES,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Split grouped cast lines into fields and carry the current name down.

    Adds ``_fields`` (the split line) and ``tag``: the last non-empty first
    field at or before the line in its file, or the file's initial carry
    (``initial``: ``file, carry``; empty string when absent).
    """
    x = _blocked(lines, block_lines).withColumn("_fields", split_fields(F.col("line"), CAST_FIELD_SEPARATOR))
    # The first field alone, so that the pass over the blocks need not split whole lines.
    first = F.split("line", CAST_FIELD_SEPARATOR, 2)[0]
    x = x.withColumn("_name", F.when(first != "", first))
    per_block = x.groupBy("file", "_block").agg(
        F.max(F.when(F.col("_name").isNotNull(), F.struct(F.col("line_no").alias("n"), F.col("_name").alias("v"))))[
            "v"
        ].alias("_last")
    )
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carries = per_block.select("file", "_block", F.last("_last", ignorenulls=True).over(before).alias("_carry_in"))
    if initial is not None:
        carries = carries.join(initial.select("file", F.col("carry").alias("_init")), "file", "left").select(
            "file", "_block", F.coalesce("_carry_in", "_init").alias("_carry_in")
        )
    upto = Window.partitionBy("file", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    out = x.join(carries, ["file", "_block"]).withColumn(
        "tag",
        F.coalesce(F.last("_name", ignorenulls=True).over(upto), F.col("_carry_in"), F.lit("")),
    )
    return out.drop("_block", "_name", "_carry_in")


def flatten_cast_list(
    data_lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES, initial: DataFrame | None = None
) -> DataFrame:
    """Cast pairs ``file, line_no, tag, entity_id`` from decoded cast data lines.

    A line with two or more fields emits the carried name and its second
    field; roles, billing and notes are dropped.  Blank lines keep the carry.
    """
    carried = carry_names(data_lines, block_lines, initial)
    return carried.filter(F.size("_fields") >= 2).select(
        "file", "line_no", "tag", F.col("_fields")[1].alias("entity_id")
    )


def render_cast_lines(pairs: DataFrame) -> DataFrame:
    """Normalised cast listing: ``person<TAB>title``."""
    return pairs.select("file", "line_no", F.concat_ws("\t", "tag", "entity_id").alias("line"))


def render_pair_lines(pairs: DataFrame, value: str = "tag") -> DataFrame:
    """Normalised keyword or genre listing: ``title<TAB>value``."""
    return pairs.select("file", "line_no", F.concat_ws("\t", "entity_id", value).alias("line"))

"""Reading the document tables and keeping shared intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.operators.common import DEFAULT_BROADCAST_ROWS, reliable_checkpoint, scratch_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

# The columns of documents that operators read.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order: runs of anything but ASCII white space (null: none)."""
    one_space = F.translate(F.coalesce(text, F.lit("")), SPACES[1:], " " * (len(SPACES) - 1))
    return F.array_remove(F.split(one_space, " "), "")


def with_free_names(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)``, in which the caller's further columns go by names that no operator uses.

    So documents may have columns of any name; ``step`` keeps them all.
    """
    away = {name: f"extra{i}" for i, name in enumerate(docs.columns) if name not in DOCUMENT_COLUMNS}
    back = {free: name for name, free in away.items()}
    done = step(docs.toDF(*[away.get(name, name) for name in docs.columns]))
    return done.toDF(*[back.get(name, name) for name in done.columns])


def keep_small(df: DataFrame) -> DataFrame:
    """Compute a narrow table once; it is read back from the session's checkpoint folder."""
    return reliable_checkpoint(df)


def keep_side(df: DataFrame) -> DataFrame:
    """Compute one side of a join once; it is broadcast if its counted rows are few enough."""
    kept = keep_small(df)
    return F.broadcast(kept) if kept.count() <= DEFAULT_BROADCAST_ROWS else kept


def keep_large(df: DataFrame, purpose: str) -> DataFrame:
    """Compute a table that carries texts once, as compressed Parquet in the checkpoint folder."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

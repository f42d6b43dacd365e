"""Small helpers shared by operators: checked broadcasts, scratch folders,
label vocabularies and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side table may have to be broadcast without a count.
DEFAULT_BROADCAST_ROWS = 1 << 20

# A label vocabulary is read to the driver once; it sets the width of the
# per-bucket weight arrays, so it must stay small.
MAX_LABELS = 4096


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Meant for side tables that are small by construction but not bounded by
    a constant (one row per input file, say).  The table is computed once and
    read back by the count and the join.  Above the limit the join stays a
    shuffle join, so the broadcast never grows with the data.
    """
    df = reliable_checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables under the session's checkpoint dir.

    The checkpoint dir is the shared, reliable folder the cluster names in
    ``spark.checkpoint.dir`` (or one set with ``setCheckpointDir``); tables
    written there survive the loss of an executor.
    """
    ensure_checkpoint_dir(spark)
    base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable.

    The folder comes from the session (``spark.checkpoint.dir``, or one set
    with ``setCheckpointDir``).  Only a local-mode session without one gets a
    fresh scratch folder of its own; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="polylabel-checkpoints-"))
    else:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (a shared, reliable folder) on the session"
        )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint(eager=True)`` into the session's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_session(table: DataFrame, session: SparkSession) -> DataFrame:
    """A computed table as seen by another session of the same application, its partitioning kept."""
    name = f"shared_{uuid.uuid4().hex}"
    table.createGlobalTempView(name)
    try:
        return session.table(f"global_temp.{name}")
    finally:
        session.catalog.dropGlobalTempView(name)


def fixed_plan_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, but without adaptive execution.

    For loops of many short jobs of one known shape: re-planning each would only
    add jobs, and merging partitions would hide that rows are in place already.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.adaptive.enabled", "false")
    return own


def vocabulary_labels(vocabulary: DataFrame) -> list[tuple[int, str]]:
    """The vocabulary as ``[(label_idx, label), ...]`` in ``label_idx`` order.

    The vocabulary is a parameter-sized table (24 labels by default); it is
    read once and its size is checked.
    """
    rows = vocabulary.select("label_idx", "label").orderBy("label_idx").limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"label vocabulary has more than {MAX_LABELS} labels")
    if not rows:
        raise ValueError("label vocabulary is empty")
    return [(int(r["label_idx"]), r["label"]) for r in rows]


def vocabulary_frame(spark: SparkSession, labels: list[tuple[int, str]]) -> DataFrame:
    """A small DataFrame ``label_idx bigint, label string`` from a checked vocabulary."""
    return spark.createDataFrame(labels, "label_idx bigint, label string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name of a non-empty list of frames."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def global_positions(df: DataFrame, order: str, name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` (a unique key) without a single-task window.

    The rows are range-partitioned by a sort; each partition's row count goes
    into a small table whose running sum gives the partition's offset.
    """
    from pyspark.sql import Window

    ranked = reliable_checkpoint(df.orderBy(order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return ranked.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias(name)
    )

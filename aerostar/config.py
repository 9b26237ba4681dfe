"""Session settings and shared folders.

Jobs never pick a machine-local folder on a cluster: intermediate tables go
under the folder the session names in ``spark.checkpoint.dir``, which a
cluster points at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# A dimension is broadcast to the join only when it has at most this many rows.
BROADCAST_ROWS_CONF = "aerostar.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
# Stored input bytes (compressed) per range when a job sorts or numbers a whole table.
PARTITION_INPUT_BYTES_CONF = "aerostar.partition.inputBytes"
DEFAULT_PARTITION_INPUT_BYTES = 128 * 1024 * 1024


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
            )
        root = tempfile.mkdtemp(prefix="aerostar-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_id() -> str:
    """Sortable, unique name for one run's outputs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run's output under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/aerostar/{name}/{new_run_id()}"


def staged(df, name: str):
    """A DataFrame written once as Parquet under the shared checkpoint folder and read back.

    Later steps read only the columns they use, and the lineage ends here.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scanned_file_bytes(df) -> int:
    """Bytes of the stored files a DataFrame's plan reads (its file-scan leaves)."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = 0
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName() == "LogicalRelation":
            total += int(str(leaf.stats().sizeInBytes()))
    return total


def range_partitions(df, most_bytes: int | None = None) -> int:
    """How many ranges to cut a whole table into when sorting or numbering it.

    At least the session's shuffle partitions, and one range per
    ``aerostar.partition.inputBytes`` of stored input (128 MB by default), so
    each range stays a task-sized piece however large the input grows. A job that
    keeps more of its rows in memory names the ``most_bytes`` for a range.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_range = int(spark.conf.get(PARTITION_INPUT_BYTES_CONF, str(DEFAULT_PARTITION_INPUT_BYTES)))
    wanted = -(-scanned_file_bytes(df) // min(per_range, most_bytes or per_range))
    return max(base, wanted)


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file functions can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def build_session(app_name: str = "aerostar", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()

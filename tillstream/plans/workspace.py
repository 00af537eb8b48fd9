"""Where jobs that write (Avro export, keyed log, stream sinks and checkpoints, the processed
order table) put files, and over how many tasks large inputs are spread.

Output goes under the session's checkpoint directory (``spark.checkpoint.dir``), a folder every
executor can reach.  Each run takes a fresh, uniquely named folder beneath it.  Only a session
running in local mode, where the machine's own disk is the shared disk, gets a scratch
checkpoint directory when none is set; on a cluster an unset directory is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Rows that one task of a shuffle holds at most, and the compressed size up to which small partitions are joined.
ROWS_PER_TASK, JOINED_PARTITIONS = 250_000, "16m"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` (created by whoever writes first)."""
    return f"{checkpoint_root(spark)}/tillstream-runs/{name}-{uuid.uuid4().hex}"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks ``rows`` rows are shuffled to: at least one per core, and so many that none holds too much."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def widen_shuffles(spark: SparkSession, rows: int) -> None:
    """Raise the session's number of shuffle partitions where it is too low to group or sort ``rows`` rows.

    Adaptive execution joins partitions again up to a compressed size, of which order rows take many times as
    much in memory, so that size is lowered with it.  Smaller inputs leave the session as it is.
    """
    if tasks_for(spark, rows) > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", tasks_for(spark, rows))
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", JOINED_PARTITIONS)

"""Session settings and shared storage locations.

Jobs that write (lakes, published tables, streaming state) keep their files
under the folder the cluster names in ``spark.checkpoint.dir``. That folder
must be shared storage on a cluster, so nothing here falls back to a
machine-local temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time, ANSI mode turns silent
# overflow into errors.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (seen payload ids, running aggregates) kept in RocksDB
    # on local disk with changelog checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quotelake",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (one machine, so a
    local folder is shared by every task), a fresh temporary folder is set.
    On a cluster a missing setting is an error: jobs need durable shared
    storage.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and spark.sparkContext.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="quotelake-checkpoints-")
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that write or checkpoint")
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/quotelake/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Evaluate ``df`` now and store it reliably under the checkpoint folder,
    cutting its lineage: later stages read the stored copy, and the input is
    not recomputed if an executor is lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows that one task writes at most, so that files stay at a few hundred MB.
MOST_ROWS_PER_WRITER = 4_000_000


def write_parallelism(spark: SparkSession, n_rows: int = 0) -> int:
    """How many tasks lay out a table of ``n_rows`` in day folders: as many as
    the session's shuffle partitions, and more when each would have too many
    rows. Few rows are spread, too: every day is a file of its own anyway."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // MOST_ROWS_PER_WRITER))

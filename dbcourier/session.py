"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (checkpoints, versioned control tables, exported
files of a demo run) use the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by every executor, so work written there survives a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from dbcourier import fs

CHECKPOINT_CONF = "spark.checkpoint.dir"
_run_dirs: list[str] = []  # made by this process and not removed yet

# Settings every job of this package is written for: adaptive execution (runtime
# coalescing, skew splitting and broadcast conversion behind a measured size), and UTC
# as the session zone so that TIMESTAMP_NTZ telemetry keeps its wall clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_conf(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Settings for a large cluster reading about ``input_bytes`` per job.

    The initial shuffle width is sized so each partition holds about ``partition_bytes``
    of input (at most 100,000 partitions; shuffles carry projected, partly aggregated
    rows, usually far less than the input); adaptive execution then coalesces small
    partitions and splits skewed ones at run time.
    Streaming state lives in RocksDB, off the JVM heap, so large dedup and per-event state
    does not pressure executor memory.
    """
    partitions = min(100_000, max(200, -(-input_bytes // partition_bytes)))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str = "dbcourier", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session with neither set gets a fresh local folder, registered for the rest
    of the session; on a cluster the setting is required.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="dbcourier-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _run_dirs.append(path)
    return path


def remove_run_dirs(spark: SparkSession) -> int:
    """Remove the folders that this process got from :func:`new_run_dir`; returns how many existed.

    Results are read from these folders, so call this once they are written elsewhere. Folders of
    other processes in the same shared folder stay.
    """
    removed = 0
    while _run_dirs:
        removed += fs.delete(spark, _run_dirs.pop())
    return removed

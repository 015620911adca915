"""Session settings and the shared working folder.

Jobs that cut lineage (exact ranking) or write tables need a folder every
executor can reach.  That folder is the cluster's `spark.checkpoint.dir`;
only a local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that matter for these jobs at any scale: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# join partitions; the session time zone keeps date arithmetic stable;
# streaming state (every order id seen, per-key aggregates) lives in RocksDB
# on local disk with changelog checkpoints instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shoplens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; cluster values win when set."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from the session's settings.

    Order: a folder already set on the context, then `spark.checkpoint.dir`;
    a local-mode session with neither gets a private temporary folder (the
    machine is the whole cluster there).  A cluster session without one is a
    configuration error, because executor-local folders do not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="shoplens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


PARTITION_BYTES = 16 << 20
_PARTITION_SIZE_CONFS = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_shuffles(spark: SparkSession, shuffled_bytes: int) -> None:
    """Let the session read, and deal up to `shuffled_bytes`, in parts of about `PARTITION_BYTES`.

    With a fixed number of partitions the memory of a task grows with the tables.
    Adaptive execution joins partitions that turn out small, so a number that is too
    high costs little.  The number is only ever raised, and a partition size that the
    session has set stays.
    """
    for name in _PARTITION_SIZE_CONFS:
        if name not in spark.conf.getAll:
            spark.conf.set(name, str(PARTITION_BYTES))
    wanted = shuffled_bytes // PARTITION_BYTES
    if wanted > shuffle_partitions(spark):
        spark.conf.set(_PARTITIONS_CONF, str(wanted))


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle has before small ones are joined."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, int(spark.conf.get(_PARTITIONS_CONF, None) or 0))


BATCH_BYTES = 4 << 20
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def ensure_workers_import(spark: SparkSession) -> None:
    """Let a local session's Python workers import this library from where it lies.

    The workers start in another folder than this process may have.  On a
    cluster the library is installed on every machine, and its path stays.

    Workers get rows in batches of about `BATCH_BYTES`, unless the session has set a
    size.  Spark's 10,000 rows are some 30 MB of usual texts, and have no bound for long
    ones; an executor and its workers hold several copies of a batch for each task.
    """
    if _BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(_BATCH_CONF, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
        if root not in paths:
            sc.environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "work", f"{name}-{uuid.uuid4().hex[:12]}")

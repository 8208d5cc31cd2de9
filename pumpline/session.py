"""Session helpers: building a session and finding shared working storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "pumpline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a local-mode session without one gets a fresh private folder; on a
    cluster a missing setting is an error, since a node-local folder would be
    invisible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        sc_dir = sc.getCheckpointDir()
        if not sc_dir:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="pumpline-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/pumpline-work/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Python UDFs and ``mapInPandas`` functions are pickled by reference, so
    workers must import ``pumpline``.  On a cluster the package is installed
    on the executors or passed with ``--py-files``; in local mode, where
    workers may start in another folder, a zip of the package is added once
    per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="pumpline-pyfiles-"), "pumpline.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)


def cluster_settings(input_bytes: int, total_cores: int, partition_mb: int = 256,
                     broadcast_mb: int = 64) -> dict[str, str]:
    """Spark settings sized for a scan of ``input_bytes`` on ``total_cores``.

    Scan splits and AQE's target shuffle partitions are ``partition_mb``,
    small enough to sort and aggregate in an executor core's memory share.
    The initial shuffle partition count is at least three per core and
    enough for the input at that size; AQE then coalesces the small ones
    and splits skewed ones.  Sides below ``broadcast_mb`` at runtime are
    broadcast by AQE; nothing is broadcast on a static guess.
    """
    size = partition_mb * 1024 * 1024
    partitions = max(3 * total_cores, -(-input_bytes // size))
    return {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(size),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_mb * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_mb * 1024 * 1024),
        # Streaming state on disk, written as changes, instead of whole in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

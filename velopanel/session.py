"""Session helpers: a tuned local session for tests and a place for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app_name: str = "velopanel") -> SparkSession:
    """A session with AQE on, the UI off and UTC as the session zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream state put them below this
    folder, which the cluster shares between executors. The setting (or a
    checkpoint folder set on the context) must be present; it is never
    replaced by a machine-local folder on a cluster; only a ``local[...]``
    session without the setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared storage; its own temp folder serves.
        root = tempfile.mkdtemp(prefix="velopanel-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def has_shared_dir(spark: SparkSession) -> bool:
    sc = spark.sparkContext
    return bool(sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir())


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/velopanel/{job}/{uuid.uuid4().hex}"

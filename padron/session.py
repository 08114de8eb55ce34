"""Session settings and the shared folders the jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.padron.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the jobs: UTC, adaptive execution, no UI."""
    b = SparkSession.builder.appName("padron")
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none, a local session (tests, a laptop) gets a new
    folder for this session only; on a cluster the setting is required,
    because a folder on one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = configured or tempfile.mkdtemp(prefix="padron-checkpoints-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def _shared_root(spark: SparkSession) -> str:
    """The folder the checkpoint directory lives in (shared on a cluster)."""
    cp = checkpoint_dir(spark).rstrip("/")
    return cp.rsplit("/", 1)[0] if "/" in cp else cp


def output_dir(spark: SparkSession) -> str:
    """Where published tables, exports, ledger and event log go.

    Set ``spark.padron.output.dir`` in the session to choose it; otherwise a stable
    ``padron-output`` folder beside the cluster's checkpoint folder is used.
    """
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _shared_root(spark) + "/padron-output"

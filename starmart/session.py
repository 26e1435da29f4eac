"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC so that timestamp_ntz values and
# yyyyMMdd keys never shift, and adaptive execution so that joins against
# dimensions become broadcasts when their measured size allows it and skewed
# partitions (one hot customer) are split at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "starmart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster the folder must be shared storage named by the cluster in
    ``spark.checkpoint.dir``; it is never invented there.  Only a local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so that checkpoints and job output survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds this application's checkpoints."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = ensure_checkpoint_dir(spark)
    # getCheckpointDir() names an application subfolder; use its parent.
    return os.path.dirname(current.rstrip("/"))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared checkpoint root.

    Jobs that must write (warehouse reloads, stream checkpoints) use it when
    the caller gives no target; each call names a fresh folder, so runs never
    see each other's files.
    """
    return f"{checkpoint_root(spark)}/starmart-{label}-{uuid.uuid4().hex[:12]}"

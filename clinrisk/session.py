"""Spark session settings and the shared output folder.

Jobs that write tables, models, stream checkpoints or reports write them under
the shared folder the cluster names in ``spark.checkpoint.dir`` (or an explicit
``spark.clinrisk.workspace``). Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.clinrisk.workspace"

# Version of the output layout: outputs written by an older layout are left alone and never reused.
LAYOUT_VERSION = "v3"


def build_session(master: str | None = None, app_name: str = "clinrisk",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for.

    AQE re-plans joins and coalesces small shuffle partitions at run time,
    and its skew-join handling splits oversized partitions.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the workspace setting, else ``spark.checkpoint.dir``."""
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        cp = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = cp.get() if cp.isDefined() else None
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or spark.clinrisk.workspace) "
            "to a folder every executor can reach")
    return root.rstrip("/")


def data_key(data_dir: str) -> str:
    """A short, stable name for a data folder, so outputs of different inputs never mix."""
    norm = os.path.normpath(data_dir)
    return f"{os.path.basename(norm) or 'data'}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for outputs derived from ``data_dir``."""
    return "/".join([shared_root(spark), "clinrisk", LAYOUT_VERSION, data_key(data_dir), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder."""
    cp = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not cp.isDefined():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")

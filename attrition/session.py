"""Session construction and the shared workspace folder.

Jobs that persist tables (cleaned extracts, splits, models, alert state) write
under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster
that folder is shared storage; only a local session without the setting gets a
fresh folder under the system temporary directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "attrition",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a new folder is made
    under the temporary directory and registered as the checkpoint folder.
    A cluster session without the setting is an error: machine-local folders
    are not visible to every executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="attrition-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared workspace (not created).

    It lies in the configured folder itself, so that later applications find what this
    one leaves. Spark's own checkpoints go to a new folder for each application.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(shared.removeprefix("file:"), "attrition", *parts)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job."""
    return workspace(spark, "runs", job, uuid.uuid4().hex[:12])


def dataset_tag(root: str) -> str:
    """A short stable tag for an input folder, used to find earlier artefacts."""
    place = root if "://" in root else os.path.abspath(root)
    return hashlib.sha1(place.encode()).hexdigest()[:12]

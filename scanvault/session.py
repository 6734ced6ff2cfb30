"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that write (catalog versions, extracts, archives) put their output under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting points at shared
storage that every executor can reach; it is read from the session and only set here
when it is missing (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_local_work_dir: str | None = None
_shipped: set = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "scanvault",
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    AQE re-plans joins at run time (broadcast only when the measured side is below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``), coalesces small shuffle
    partitions and splits skewed ones, which matters because one quality-control
    phantom patient can hold a large share of all rows.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    When the session has none, a local run gets a fresh private folder, created once per
    process and registered as the checkpoint folder; on a cluster that is an error, since
    executors could not see the folder.
    """
    global _local_work_dir
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if _local_work_dir is not None:
        return _local_work_dir
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    _local_work_dir = tempfile.mkdtemp(prefix="scanvault-")
    spark.sparkContext.setCheckpointDir(os.path.join(_local_work_dir, "checkpoints"))
    return _local_work_dir


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` that no earlier run has used."""
    return f"{work_dir(spark)}/scanvault/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's executors.

    Jobs that run Python on executors (file reading and writing) call this; a zip
    of the package is added once per Spark context with ``addPyFile``. Where the
    package is installed on every node already, the extra copy is harmless.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="scanvault-code-")
    archive = os.path.join(folder, "scanvault.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(key)

"""Session helpers: building a session, shipping the package, scratch folders."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_ship_lock = threading.Lock()
_shipped: set[str] = set()


def build_session(master: str | None = None, app_name: str = "sparkledger",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that joins against small dimension tables
    become broadcast joins at run time and skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    The package folder is zipped once per session and added with
    ``addPyFile``, so executors import the same code whatever their working
    directory is.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _ship_lock:
        if key in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="sparkledger-pyfiles-")
        archive = os.path.join(out_dir, "sparkledger.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in root:
                    continue
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _shipped.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir``).  Only a local
    session without that setting gets a fresh temporary folder; a cluster
    session without it is an error, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    local = tempfile.mkdtemp(prefix="sparkledger-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or no rows if its folder doesn't exist yet; any other failure is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have the driver's JVM delete a folder that this run made when it ends."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)


def materialize(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written as a Parquet table below the checkpoint root and read back.

    It cuts the lineage: a lost executor costs a reread of files instead of a
    new run of everything before.  The shuffle files that the write needed go
    as soon as it ends, and the table itself goes when the session's JVM does.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)

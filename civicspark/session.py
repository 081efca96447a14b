"""Spark session helpers and the shared storage root for job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "civicspark") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce at run time and skewed join
    partitions are split; the web UI is off because nothing here serves pages.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Some jobs run many short Spark jobs; keep the status store (held in the
        # driver heap) small.
        .config("spark.ui.retainedJobs", "200")
        .config("spark.ui.retainedStages", "200")
        .config("spark.sql.ui.retainedExecutions", "100")
        .config("spark.driver.memory", os.environ.get("CIVICSPARK_DRIVER_MEMORY", "16g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only when the session has none (local runs and
    tests) a fresh private folder is made and registered as the checkpoint
    directory, so that ``DataFrame.checkpoint`` works the same way.  On a
    cluster such a folder would be another one on every machine, so there the
    setting is required.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="civicspark-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable target; return it."""
    root = storage_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the storage root for one job's output."""
    return "/".join([storage_root(spark), "civicspark", *parts])


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """A path for one job's output over the tables in ``root``; other folders have other paths."""
    return job_path(spark, *parts, hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``civicspark`` importable in Python workers (once per application).

    Operators that run NumPy inside tasks reference this package's functions;
    zipping it and registering the archive with ``addPyFile`` is the same
    thing ``spark-submit --py-files`` does.
    """
    import importlib.util
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    spec = importlib.util.find_spec("civicspark")
    pkg_dir = os.path.dirname(spec.origin)
    out_dir = tempfile.mkdtemp(prefix="civicspark-pkg-")
    archive = os.path.join(out_dir, "civicspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)

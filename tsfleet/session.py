"""Session helpers: a tuned local session for tests and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tsfleet") -> SparkSession:
    """A session with the settings the library expects: UTC, AQE on, UI off."""
    return (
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
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session, then the folder set with
    ``SparkContext.setCheckpointDir``. When both are unset, a folder is only
    invented for a local master (tests, laptops); on a cluster the setting is
    required, since a machine-local folder would not be seen by other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tsfleet-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def local_path(folder: str) -> str | None:
    """The path that plain file calls can use for ``folder``, or None when it lies in a remote store."""
    parts = urlsplit(folder)
    if parts.scheme in ("", "file"):
        return parts.path
    return None


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tsfleet`` importable by Python workers (once per application).

    Pandas UDFs refer to library functions by module, so the workers need
    the package: it is zipped into the shared folder and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    # A remote shared folder is not writable with local file calls; the zip is
    # only the source of addPyFile, which copies it to every executor itself.
    base = local_path(shared_dir(spark)) or tempfile.mkdtemp(prefix="tsfleet-pyfiles-")
    target = os.path.join(base, "pyfiles", f"tsfleet-{uuid.uuid4().hex[:8]}.zip")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread_by_key(df, keys):
    """Hash-partition ``df`` by ``keys`` into as many partitions as the cluster runs tasks.

    Grouped pandas stages are compute-bound while their input is small, so
    adaptive execution would merge their shuffle partitions by size and run
    the fits of many series in one task. An explicit repartition keeps one
    task per slot; the grouping that follows reuses this partitioning.
    """
    spark = df.sparkSession
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        configured = 0
    n = max(configured, spark.sparkContext.defaultParallelism, 1)
    return df.repartition(n, *keys)

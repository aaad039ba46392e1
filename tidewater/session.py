"""Session settings and the shared work folder.

Every job that writes intermediate results (document tables, stream
checkpoints, sink folders, saved models) puts them below one shared root:
the folder the cluster names in ``spark.checkpoint.dir``.  On a local
session without that setting a fresh temporary folder is taken instead;
on a cluster the setting is required, because a machine-local folder is
not visible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Runtime SQL options every job relies on: UTC calendar arithmetic, adaptive
# re-planning (partition coalescing, skew-join splitting) and Arrow batches
# for the few pandas-backed steps.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Visits are put together in each task before the shuffle, so a busy client stays small.
    "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
}


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    The few steps that run Python on executors (the heavy-hitter summary,
    push delivery) refer to code of this package; the package is zipped once
    and added with ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tidewater-package-"), "tidewater.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    out.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options above to a session the caller owns."""
    for key, value in RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for one job's outputs."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, name: str, *keys: str) -> str:
    """A folder that is the same for equal keys, e.g. a model per input table."""
    digest = hashlib.sha1("\0".join(keys).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/{name}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_local(spark: SparkSession, path: str) -> bool:
    """True when ``path`` lies on a disk of this machine or one mounted on it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def has_subfolders(spark: SparkSession, path: str, pattern: str = "*") -> bool:
    """True when ``path`` holds at least one entry matching ``pattern``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jpath)
    return found is not None and len(found) > 0


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move a folder this job wrote into its final place."""
    jvm = spark.sparkContext._jvm
    s_path = jvm.org.apache.hadoop.fs.Path(src)
    fs = s_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    d_path = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d_path.getParent())
    return fs.rename(s_path, d_path)


def latest_subfolder(spark: SparkSession, path: str, marker: str) -> str | None:
    """The last (by name) subfolder of ``path`` that holds ``marker``, if any."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{path}/*/{marker}")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jpath) or []
    names = sorted(str(s.getPath().getParent().toString()) for s in found)
    return names[-1] if names else None

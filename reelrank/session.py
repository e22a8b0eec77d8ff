"""Session settings and the shared folder that jobs write to.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session; only
a local-mode session without one gets a private scratch folder, because on a
single machine a temporary folder is as shared as it gets.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
INITIAL_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Spark's own part size, as its settings may spell it.
USUAL_PARTS = ("64m", "64mb", "67108864b", "67108864")
#: Bytes of compressed ratings per part of a shuffle.
SHUFFLED_INPUT = 2 << 20
READ_SIZE = "spark.sql.files.maxPartitionBytes"
#: Spark's own size of what a task reads, as its settings may spell it.
USUAL_READS = ("128m", "128mb", "134217728b", "134217728")

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "reelrank",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables, also set as the context's checkpoint dir."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: jobs need a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="reelrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder below the shared folder where a job keeps its output for one source, the same on every run."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or shared_folder(spark)
    return f"{root.rstrip('/')}/{name}-{hashlib.md5(source.encode()).hexdigest()[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Let later shuffles have as many parts as the data at ``path`` needs, so that the memory of a task doesn't grow with it.

    Rating rows compress well: 64 MB of them, Spark's usual part, take gigabytes when sorted, and
    so do the 128 MB that a task may read from files when it counts them by user and film.
    Sizes that were set for the session stay, and so does a larger number of parts.
    """
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
    parts = max(size // SHUFFLED_INPUT, shuffle_partitions(spark), int(spark.conf.get(INITIAL_PARTS, None) or 0))
    spark.conf.set(INITIAL_PARTS, str(parts))
    if spark.conf.get(PART_SIZE).lower() in USUAL_PARTS:
        spark.conf.set(PART_SIZE, "8m")
    if spark.conf.get(READ_SIZE).lower() in USUAL_READS:
        spark.conf.set(READ_SIZE, "16m")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per application.

    Pandas kernels run in executor-side Python processes, which import the
    package to unpickle them; a zip of the package is added to the context.
    """
    import importlib.util
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    name = os.path.basename(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="reelrank-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for file in files:
                if file.endswith(".py") or file.endswith(".sql"):
                    full = os.path.join(folder, file)
                    zf.write(full, os.path.relpath(full, root))
    if importlib.util.find_spec(name) is not None:
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

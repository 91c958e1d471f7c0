"""Session settings and the shared work folder."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job of the library relies on: adaptive execution (runtime
# broadcast conversion, partition coalescing, skew splitting), UTC time and
# Arrow transfer for the Python taggers.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Texts reach hundreds of kilobytes; smaller Arrow batches bound what one
    # Python tagger holds at once.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    STATE_STORE: ROCKSDB,
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "mentiontally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``conf`` entries override the defaults; on a cluster leave ``master``
    unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever store the session names.

    State with several variables needs it. A stream takes its settings when it starts,
    so the session's own setting comes back afterwards.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and lineage cuts under it, so it
    must be visible to every executor (HDFS, S3, a shared mount).
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/mentiontally/{job}/{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's default number of tasks."""
    return spark.sparkContext.defaultParallelism


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers, once per application.

    Executors unpickle the taggers by reference to this package. On a
    cluster it comes with ``--py-files`` (or is installed on the executors),
    and nothing is done here. In local mode, when no ``--py-files`` carries
    it, the package is zipped on this machine and added with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    shipped = sc.getConf().get("spark.submit.pyFiles", "") or ""
    if "mentiontally" in shipped or not sc.master.startswith("local"):
        _SHIPPED.add(sc.applicationId)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="mentiontally-pkg-")
    archive = os.path.join(folder, "mentiontally.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(dirpath, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

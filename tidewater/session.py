"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

ARROW_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
CHECKPOINT_CONF = "spark.checkpoint.dir"
# Streaming state (deduplication keys, window aggregates) lives in RocksDB,
# off the JVM heap, so large state does not pressure executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time (all wire times are UTC epoch counts), adaptive query
    execution with skew-join splitting and partition coalescing, Arrow for the
    few Python stages, RocksDB for streaming state, and no web UI. ``checkpoint_dir`` names the shared work
    folder (``spark.checkpoint.dir``) when the cluster does not set one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    parts = shuffle_partitions or int(os.environ.get("TIDEWATER_SHUFFLE_PARTITIONS", "8"))
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        # Readers find the files that other sessions have added to a table after this time.
        .config("spark.sql.metadataCacheTTLSeconds", "10")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Partitions are found below a table's location, so a rewritten table changes over in one step.
    spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, staged inputs and the lakehouse tables of
    a run below it. The folder must be visible to every executor, so on a
    cluster it is read from the session and never invented; only a local
    session without one gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-local-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def _bound_arrow_batches(spark: SparkSession) -> None:
    """Send Python stages fewer rows at once than Spark's default, since a row may hold a whole document."""
    if spark.conf.get(ARROW_ROWS_CONF) == "10000":
        spark.conf.set(ARROW_ROWS_CONF, "2000")


def prepare(spark: SparkSession) -> SparkSession:
    """Make a session ready for the jobs: UTC time, dynamic overwrite, package shipped.

    Readers call this, so a job works in any session: wire times are UTC
    epoch counts and reports bucket them by UTC day and hour.
    """
    _bound_arrow_batches(spark)
    configure(spark)
    ship_package(spark)
    return spark


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df):
    """Materialise ``df`` to the shared checkpoint folder and return the reloaded frame.

    Used by iterative jobs so that a lost executor recomputes at most one
    iteration, never the whole lineage.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per SparkContext.

    When the work folder is on the local filesystem (a local session), the
    package is zipped there and added with ``addPyFile``. On a cluster, whose
    work folder is a shared remote filesystem, the package is expected on the
    executors already (installed, or passed with ``--py-files``).
    """
    import zipfile

    import tidewater

    sc = spark.sparkContext
    if getattr(sc, "_tidewater_shipped", False):
        return
    run_dir = new_run_dir(spark, "pyfiles")
    if "://" in run_dir and not run_dir.startswith("file://"):
        sc._tidewater_shipped = True
        return
    target_dir = run_dir.replace("file://", "").replace("file:", "")
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, "tidewater.zip")
    pkg_dir = os.path.dirname(os.path.abspath(tidewater.__file__))
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._tidewater_shipped = True

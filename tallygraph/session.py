"""Session helpers: building a session for the command line and locating shared storage."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(app_name: str = "tallygraph", master: str | None = None) -> SparkSession:
    """A session with adaptive execution and UTC timestamps (cluster settings come from spark-submit)."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # article bodies reach a few hundred KB: keep Arrow batches of their text small
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        # streaming de-duplication keeps every id seen; RocksDB keeps that state on disk
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and resumable state.

    It is the cluster's ``spark.checkpoint.dir``.  Only when a local-mode session has none
    (a test run) is a fresh temporary folder created and registered as the checkpoint
    folder; on a cluster a machine-local folder would not survive a lost executor, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        existing = sc.getCheckpointDir()
        if existing:
            _LOCAL_WORK_DIRS[key] = existing.rstrip("/")
        elif not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for this job")
        else:
            local = tempfile.mkdtemp(prefix="tallygraph-")
            sc.setCheckpointDir(local)
            _LOCAL_WORK_DIRS[key] = local
    return _LOCAL_WORK_DIRS[key]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder (configured first if needed)."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def fresh_subdir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder name under :func:`work_dir` for one run's intermediate output."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def write_attempt(df: DataFrame, step: str) -> str:
    """Write ``df`` to a new folder below ``step`` and return that folder.

    A stopped write leaves a folder without a success marker, which is never read.
    """
    attempt = f"{step}/{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    return attempt


def completed_attempts(spark: SparkSession, root: str, last: str = "") -> dict[str, str]:
    """The complete attempt of each step below ``root`` (``root/step/attempt``), by step name.

    An attempt of several parts is complete when ``last``, the part written last (such as
    ``"links/"``), has its success marker.  Only file names are listed; no table is read.
    """
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{root}/*/*/{last}_SUCCESS")
    files = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern)
    markers = [f.getPath().toString() for f in files or []]
    found = {}
    for marker in sorted(markers, reverse=True):
        step, attempt = marker.removesuffix(f"/{last}_SUCCESS").split("/")[-2:]
        found[step] = f"{root}/{step}/{attempt}"
    return found


@contextmanager
def fixed_partitioning(spark: SparkSession, partitions: int | None = None):
    """Plan statically inside the block: no adaptive execution, no size-guessed broadcasts.

    A checkpoint taken from an adaptively planned query reports an unknown partitioning,
    so later joins shuffle it again; planned statically, a ``repartition(n, key)`` stays
    known and co-partitioned joins on ``key`` reuse it.  Automatic broadcasts are off as
    well, because static planning would size them from compressed file sizes; explicit
    ``broadcast()`` hints on size-checked data still apply.  With ``partitions``, shuffles
    inside the block (aggregates, joins) use that many partitions.
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    with _settings(spark, settings):
        yield


@contextmanager
def sized_partitioning(spark: SparkSession, partitions: int):
    """Shuffles inside the block make ``partitions`` partitions, none of which are put together.

    For work whose memory is a large multiple of its shuffled bytes, by which adaptive
    execution would size its tasks; all else about adaptive execution stays on.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with _settings(spark, settings):
        yield


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)

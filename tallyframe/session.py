"""Session helpers: a tuned session builder and the shared folder for
checkpoints, stored tables and saved models."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False) -> SparkSession:
    """Session with adaptive execution on, a UTC clock and the UI off.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition stays near 128-256 MB; adaptive execution then coalesces
    small partitions and splits skewed join partitions at run time. With
    ``rocksdb_state`` streaming state lives in RocksDB instead of the JVM
    heap (choose it before a stream's first run; its checkpoint keeps it).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, stored tables and models live below it so that they
    survive the loss of any executor. A folder set on the context with
    ``setCheckpointDir`` is accepted too.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job below the shared folder.

    With ``run_id`` the folder is stable, so a restarted job finds its
    checkpoint again; without it every call gets a fresh folder.
    """
    return os.path.join(shared_folder(spark), "tallyframe", job, run_id or uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that later steps
    neither repeat the earlier ones nor depend on the executors that ran them."""
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_by_key(df: DataFrame, key: str, job: str) -> Iterator[DataFrame]:
    """Like ``stored``, but in buckets of ``key``, so that joins on it leave these rows
    where they are. ``df`` should be partitioned by ``key``. The table has a name in
    the catalog within the ``with`` block only."""
    spark = df.sparkSession
    path = job_folder(spark, job)
    name = f"stored_{os.path.basename(path)}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # the files stay


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tallyframe`` importable in every Python worker of this
    application by zipping the installed package and adding it with
    ``addPyFile`` (Spark copies it to the executors). Needed when the
    workers do not already have the package, for example when the session
    was started from another working directory. Done once per application.
    """
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tallyframe-"), "tallyframe.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)

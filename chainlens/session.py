"""Spark session defaults and shared scratch locations."""

from __future__ import annotations

import contextlib
import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "chainlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job stores.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder, since there
    every task sees the same disk.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="chainlens-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared root if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_root(spark), "rdd-checkpoints"))


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/chainlens-runs/{purpose}-{uuid.uuid4().hex[:12]}"


# Open scratch scopes of the current thread (stream micro-batches run on their own threads).
_scopes = threading.local()


#: Makes Spark delete the shuffle files of a query when it ends, not when the driver collects garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How this module writes tables. Batches for Python are bounded in bytes too, as 10,000 long texts at once take much memory.
_WRITING = {_DROP_SHUFFLES: "true", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def materialize(df: DataFrame, purpose: str = "stage", outlive: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once and stores it columnar, so later reads are vectorised. Inside
    :func:`scratch_scope` the table is removed when the scope closes; with
    ``outlive`` it belongs to the scope around that one, if any.
    """
    return materialize_with_path(df, purpose, outlive)[0]


def materialize_with_path(df: DataFrame, purpose: str = "stage", outlive: bool = False) -> tuple[DataFrame, str]:
    """:func:`materialize`, also returning the table's folder (for :func:`remove_tables`)."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/chainlens-tmp/{purpose}-{uuid.uuid4().hex[:12]}"
    open_scopes = getattr(_scopes, "stack", [])
    if len(open_scopes) > outlive:
        open_scopes[-1 - outlive].append(path)
    before = {key: spark.conf.get(key) for key in _WRITING}
    for key, value in _WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.parquet(path), path


def remove_tables(spark: SparkSession, paths) -> None:
    """Delete tables this run wrote with :func:`materialize_with_path` and no longer reads."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(conf).delete(jpath, True)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on leaving the block, the tables :func:`materialize` wrote inside it.

    Use it around work whose results land elsewhere (a load run, a stream
    micro-batch), so intermediate tables do not pile up in the shared folder.
    DataFrames read from those tables must not be used after the block.
    """
    if not hasattr(_scopes, "stack"):
        _scopes.stack = []
    made: list[str] = []
    _scopes.stack.append(made)
    try:
        yield
    finally:
        _scopes.stack.pop()
        remove_tables(spark, made)

"""Session settings and the shared working folder for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the library: adaptive execution for
# runtime re-planning and skew handling, UTC timestamps, no web UI, and a
# state store that spills to disk for the streaming jobs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # stream de-duplication keeps one key per distinct line; RocksDB keeps that state off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    if master.startswith("local"):
        # in local mode the driver JVM also holds every executor's cached blocks
        builder = builder.config("spark.driver.memory", "12g")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system or object store), because executors and restarted drivers must see
    it. Only a local-mode session without the setting gets a fresh temporary
    folder, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(root)
    elif not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check a path through Hadoop's file system, which also covers object stores."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def materialize(df, name: str = "prepared"):
    """Cut a DataFrame's lineage by writing it once to the shared checkpoint folder, then cache it.

    Iterative fits read their input many times. The written table lives in
    the shared checkpoint folder, so a lost executor's cached blocks are
    rebuilt from those files instead of from the upstream shuffles. A small
    table is spread over the session's cores so that each pass runs in
    parallel.
    """
    from pyspark import StorageLevel

    from tessera.operators.partials import spread

    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    out = spread(spark.read.parquet(path)).persist(StorageLevel.MEMORY_AND_DISK)
    out._tessera_materialized = path
    return out


def keep(df):
    """Cache a DataFrame that is cheap to rebuild (read from a written table or a plain scan).

    Iterative passes read it from memory; a lost executor's blocks are
    rebuilt from the files it was read from.
    """
    from pyspark import StorageLevel

    from tessera.operators.partials import spread

    return spread(df).persist(StorageLevel.MEMORY_AND_DISK)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`run_folder` that this run has written and nothing reads any more."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def release(df) -> None:
    """Unpersist a DataFrame from :func:`materialize` and delete the folder it wrote in this run."""
    df.unpersist()
    path = getattr(df, "_tessera_materialized", None)
    if path:
        delete_folder(df.sparkSession, path)
        df._tessera_materialized = None

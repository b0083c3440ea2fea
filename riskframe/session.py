"""Spark session settings and the shared storage locations jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_CONF = "spark.riskframe.store.dir"


def build_session(
    master: str | None = None,
    app_name: str = "riskframe",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the settings every job assumes.

    AQE stays on so Spark coalesces small shuffles, splits skewed join partitions and
    turns joins whose runtime side is small into broadcast joins (size-checked by the
    engine against ``autoBroadcastJoinThreshold``). Session time zone is UTC so date to
    epoch conversions do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` of the session.

    When the session names none, a ``checkpoints`` folder of the store is used (the store
    lives in the session's warehouse, a shared file system on a cluster). The folder is
    also registered as the checkpoint folder of the Spark context.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or store_path(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path


def store_dir(spark: SparkSession) -> str:
    """Root folder of the tables, models and quarantines the jobs write.

    ``spark.riskframe.store.dir`` when set, else a ``riskframe`` folder in the session's
    warehouse directory (a shared file system on a cluster).
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/riskframe"
    return root


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_dir(spark).rstrip("/"), *parts])


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    files, folder = _file_system(spark, path)
    files.delete(folder, True)


def replace_made(spark: SparkSession, path: str, by: str) -> None:
    """Put the folder ``by`` in the place of ``path``; the caller made both in this run."""
    remove_made(spark, path)
    files, folder = _file_system(spark, by)
    if not files.rename(folder, spark._jvm.org.apache.hadoop.fs.Path(path)):
        raise OSError(f"could not rename {by} to {path}")

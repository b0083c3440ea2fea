"""Reading input tables and storing intermediate ones where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    ``spark.checkpoint.dir`` of the session; only a session that names none (a test, a notebook
    on one machine) falls back to a folder beside its warehouse tables.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints").rstrip("/")


def new_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once to the shared folder and return the stored table.

    What follows starts from complete files, so a lost executor costs a re-read and never a
    second run of the steps before.
    """
    spark = rows.sparkSession
    path = new_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

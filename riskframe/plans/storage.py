"""Writing job outputs (feature tables, quarantines, models) under the shared store."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe.session import store_path


def write_table(
    spark: SparkSession,
    df: DataFrame,
    *parts: str,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as Parquet into a new folder under ``<store>/<parts...>`` and return its path.

    Every run has a folder of its own, so a table that another job or session still reads
    stays as it is. Spark commits the files of a write job only when every task succeeded.
    """
    path = store_path(spark, *parts, f"run-{uuid.uuid4().hex}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, *parts: str, **kw) -> DataFrame:
    """Write and return the stored table: later stages read it instead of the whole lineage."""
    path = write_table(spark, df, *parts, **kw)
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none. A table that cannot be read is an error."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise

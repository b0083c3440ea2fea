"""Incremental loads: merging arriving batches into stored tables, safe to replay and restart.

``complaints_upsert`` merges complaint batches by ``cr_id``. The table is split into buckets by
key. A batch writes its rows as a new version of the buckets that its keys fall into, and then one entry to a
commit log. A version takes in the versions before it that are no larger than itself, so that a bucket has few of
them and each row is rewritten a few times only, however many batches there are. The newest row of a key counts. Entries name the
stream and the number of the batch in it: a batch that is already there is skipped, so a replay changes
nothing, while a stream begun anew, with a new checkpoint, is another stream and delivers everything again.
The checkpoint makes a restarted job resume after the last batch it committed.

``feature_table_upsert`` recomputes one study window of the officer feature table and
replaces only that window's partition of the stored table (dynamic partition overwrite),
so the table stays keyed by (officer, window).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import parse_date_text
from riskframe.periods import DEFAULT_WINDOW, StudyWindow
from riskframe.plans.features import build_features, source_tag
from riskframe.session import store_path
from riskframe.sources import Sources
from riskframe.plans.storage import read_if_written
from riskframe.streaming.streams import stream_checkpoint, stream_source

COMPLAINT_COLUMNS = ("cr_id", "incident_date", "complaint_date", "closed_date", "beat", "location", "full_address")
#: What tells which of two rows arrived later.
ARRIVAL = ("file_modification_time", "file_path", "row_index")
#: ``rows`` counts each bucket's rows in this version. ``since`` is the oldest version that it replaces there, or itself;
#: entries without them replace all versions before.
COMMITS = "stream string, batch_id long, version string, buckets array<int>, rows array<long>, since array<string>"
#: Parts of a stored table that are rewritten one by one.
BUCKETS = 64


def newest_rows(rows: DataFrame, key: str, *age: Column) -> DataFrame:
    """One row for each ``key``: the first in the order of ``age``."""
    order = Window.partitionBy(key).orderBy(*age)
    return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def typed_complaints(rows: DataFrame, *more: str) -> DataFrame:
    """Complaint rows with date texts read as dates (bad or null text -> null)."""
    return rows.select(
        "cr_id",
        parse_date_text("incident_date").alias("incident_date"),
        parse_date_text("complaint_date").alias("complaint_date"),
        parse_date_text("closed_date").alias("closed_date"),
        "beat",
        "location",
        "full_address",
        *more,
    )


class KeyedTable:
    """A table keyed by one column, stored as versions of its buckets plus a commit log."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def commits(self) -> DataFrame:
        log = read_if_written(self.spark, f"{self.root}/_commits", COMMITS)
        return self.spark.createDataFrame([], COMMITS) if log is None else log

    def versions(self) -> dict[int, list[tuple[str, int]]]:
        """For each bucket the versions that hold its rows, oldest first, and how many rows each has."""
        found: dict[int, list[tuple[str, int]]] = {}
        for entry in sorted(self.commits().collect(), key=lambda e: e.version):  # one for each batch
            n = len(entry.buckets)
            for bucket, rows, since in zip(entry.buckets, entry.rows or [0] * n, entry.since or [""] * n, strict=True):
                found[bucket] = [v for v in found.get(bucket, []) if v[0] < since] + [(entry.version, rows)]
        return found

    def _read(self, versions: dict[int, list[str]]) -> DataFrame | None:
        """The stored rows of these versions of each bucket, with their ``_version``."""
        paths = [f"{self.root}/rows/{version}/bucket={bucket}" for bucket, some in versions.items() for version in some]
        version = F.regexp_extract("_metadata.file_path", r"/rows/([^/]+)/bucket=\d+/[^/]+$", 1)
        return self.spark.read.parquet(*paths).withColumn("_version", version) if paths else None

    def current(self) -> DataFrame | None:
        """The newest row of each key; None if nothing was ever written."""
        versions = {bucket: [v for v, _ in some] for bucket, some in self.versions().items()}
        rows = self._read(versions)
        if rows is None or all(len(some) == 1 for some in versions.values()):
            return rows and rows.drop("_version")
        return newest_rows(rows, self.key, F.desc("_version")).drop("_version")

    def merge(self, batch: DataFrame, stream: str, batch_id: int) -> None:
        """Insert or replace the rows of ``batch``, which has each key once."""
        if not self.commits().where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty():
            return
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")
        before = self.versions()
        touched, rows, since, taken = [], [], [], {}
        for number, n in batch.groupBy(bucket).count().collect():
            older, taken[number] = before.get(number, []), []
            while older and older[-1][1] <= n:
                *older, (name, more) = older
                taken[number].append(name)
                n += more
            touched.append(number)
            rows.append(n)
            since.append(min(taken[number], default=version))
        merged, old = batch, self._read(taken)
        if old is not None:
            both = batch.withColumn("_version", F.lit(version)).unionByName(old)
            merged = newest_rows(both, self.key, F.desc("_version")).drop("_version")
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/rows/{version}")
        self.spark.createDataFrame([(stream, batch_id, version, touched, rows, since)], COMMITS).write.mode("append").parquet(f"{self.root}/_commits")


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The name of the stream that keeps its progress in ``checkpoint``, given when the checkpoint is new."""
    path = f"{checkpoint.rstrip('/')}/name"
    if read_if_written(spark, path, "name string") is None:
        spark.createDataFrame([(uuid.uuid4().hex,)], "name string").write.parquet(path)
    return spark.read.schema("name string").parquet(path).first().name


def complaints_upsert(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Merge every arriving complaints file into the stored complaints table; return the table.

    Where files have different rows for a complaint, the newest file counts.
    A run goes on where the last one with the same ``checkpoint`` stopped.
    """
    tag = source_tag(source_dir)
    table = KeyedTable(spark, store_path(spark, "tables", "complaints", tag), "cr_id")
    stream = stream_source(spark, source_dir, "complaints", files_per_batch)
    arriving = typed_complaints(stream.select("*", *(F.col(f"_metadata.{c}").alias(c) for c in ARRIVAL)), *ARRIVAL)
    checkpoint = checkpoint or stream_checkpoint(spark, "complaints_upsert", tag)
    name = stream_name(spark, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = newest_rows(batch, "cr_id", F.desc("file_modification_time"), F.desc("file_path"), F.col("row_index"))
        table.merge(newest.drop(*ARRIVAL), name, batch_id)

    query = arriving.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    current = table.current()
    if current is None:
        schema = typed_complaints(spark.createDataFrame([], stream.schema)).schema
        return spark.createDataFrame([], schema)
    return current.select(*COMPLAINT_COLUMNS)


def feature_table_upsert(
    spark: SparkSession, source_dir: str, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Recompute one window of the officer feature table and replace that window in the stored table."""
    ff = build_features(Sources(spark, source_dir), window)
    rows = ff.df.select(
        F.lit(window.label).alias("window"),
        F.lit(window.obs_first).alias("obs_first"),
        F.lit(window.obs_last).alias("obs_last"),
        F.lit(window.target_first).alias("target_first"),
        F.lit(window.target_last).alias("target_last"),
        *[F.col(f"`{c}`") for c in ff.df.columns],
    )
    path = store_path(spark, "tables", "officer_features", source_tag(source_dir))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window")
        .parquet(path)
    )
    # stored windows may have other victim races, so the columns of all files count
    return spark.read.option("mergeSchema", True).parquet(path)


def _complaints_upsert_sql() -> str:
    from riskframe.plans.sql_parts import valid_date

    return (
        "SELECT DISTINCT cr_id, "
        f"{valid_date('incident_date')} AS incident_date, {valid_date('complaint_date')} AS complaint_date, "
        f"{valid_date('closed_date')} AS closed_date, beat, location, full_address FROM complaints"
    )


COMPLAINTS_UPSERT_SQL = _complaints_upsert_sql()

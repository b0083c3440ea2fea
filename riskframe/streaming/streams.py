"""Structured Streaming jobs over the raw sources arriving as files.

Each source folder is watched as a file stream. A micro-batch takes as many new files as
make up BATCH_BYTES, since each batch costs the same few jobs however little it holds. Aggregates
keep their state in the query checkpoint (RocksDB state store when the session is built
with :func:`riskframe.session.build_session`), so a restarted query continues the same
totals; nothing is dropped for lateness, a late complaint updates its old month.

The runner uses ``availableNow``: it processes every file present, then stops. Each
micro-batch writes the complete current result with ``foreachBatch`` (an overwrite, so a
retried batch is idempotent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.dates import parse_date_text
from riskframe.functions.outcomes import is_sustained
from riskframe.plans.features import source_tag
from riskframe.plans.storage import read_if_written
from riskframe.session import checkpoint_dir, store_path
from riskframe.sources.tables import SCHEMAS


#: Bytes of new files that a micro-batch takes, about.
BATCH_BYTES = 1 << 30


def stream_source(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw source ``name`` under ``source_dir`` as a file stream with its explicit schema.

    A micro-batch takes ``files_per_batch`` files, or BATCH_BYTES if that is None.

    The path is an exact-name pattern, so it works for a single ``<name>.parquet`` file and
    for a ``<name>.parquet`` folder that new files are added to.
    """
    path = f"{source_dir.rstrip('/')}/{name}[.]parquet"
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS[name]).option(*limit).parquet(path)


def stream_checkpoint(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_dir(spark).rstrip("/"), "streams", *parts])


def run_complete(spark: SparkSession, aggregate: DataFrame, name: str, tag: str) -> DataFrame:
    """Run a streaming aggregate to the end of the available input; return the stored result."""
    out = store_path(spark, "streams", name, tag)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", stream_checkpoint(spark, name, tag))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = read_if_written(spark, out)
    if result is not None:
        return result
    if query.lastProgress and query.lastProgress["batchId"] > 0:
        raise RuntimeError(f"the stream {name} has processed input before, but its result is gone from {out}")
    return spark.createDataFrame([], aggregate.schema)


def complaints_stream_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct complaints per incident month, and how many were filed over a year late.

    Re-delivered complaints are dropped by a stateful de-duplication on cr_id; late rows
    simply add to their (old) month because no watermark discards them.
    """
    s = stream_source(spark, source_dir, "complaints")
    incident = parse_date_text("incident_date")
    filed = parse_date_text("complaint_date")
    rows = (
        s.where(incident.isNotNull())
        .select("cr_id", incident.alias("incident"), filed.alias("filed"))
        .dropDuplicates(["cr_id"])
    )
    late = F.coalesce(F.datediff("filed", "incident") > 365, F.lit(False))
    agg = rows.groupBy(F.trunc("incident", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"), F.count_if(late).alias("late_complaints")
    )
    return run_complete(spark, agg, "complaints_monthly", source_tag(source_dir))


def accused_stream_officer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-officer totals of accused rows, distinct complaints and sustained rows.

    Two streaming queries keep their own de-duplication state: one over whole rows (a
    re-delivered row counts once), one over (UID, cr_id) pairs for the distinct complaint
    count; their stored results are joined on UID.
    """
    tag = source_tag(source_dir)
    s = stream_source(spark, source_dir, "complaints_accused").where(F.col("UID").isNotNull())
    cols = [f.name for f in SCHEMAS["complaints_accused"].fields]
    rows = s.dropDuplicates(cols).groupBy("UID").agg(
        F.count(F.lit(1)).alias("accused_rows"),
        F.count_if(is_sustained("final_outcome")).alias("sustained"),
    )
    pairs = s.select("UID", "cr_id").dropDuplicates(["UID", "cr_id"]).groupBy("UID").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    row_totals = run_complete(spark, rows, "accused_rows", tag)
    pair_totals = run_complete(spark, pairs, "accused_pairs", tag)
    return row_totals.join(pair_totals, "UID", "full").select(
        "UID",
        F.coalesce("accused_rows", F.lit(0)).cast("long").alias("accused_rows"),
        F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"),
        F.coalesce("sustained", F.lit(0)).cast("long").alias("sustained"),
    )


def trr_stream_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use-of-force reports per day with firearm and taser counts, re-deliveries counted once."""
    s = stream_source(spark, source_dir, "trr_main")
    day = parse_date_text("trr_date")
    rows = s.where(day.isNotNull()).select("trr_id", day.alias("day"), "firearm_used", "taser").dropDuplicates(
        ["trr_id"]
    )
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("firearm_used") == 1).alias("firearm_reports"),
        F.count_if(F.col("taser") == 1).alias("taser_reports"),
    )
    return run_complete(spark, agg, "trr_daily", source_tag(source_dir))


COMPLAINTS_STREAM_MONTHLY_SQL = """
WITH c AS (
  SELECT cr_id, min(i) AS incident, min(f) AS filed FROM (
    SELECT cr_id,
      CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(incident_date AS DATE) END AS i,
      CASE WHEN regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(complaint_date AS DATE) END AS f
    FROM complaints) WHERE i IS NOT NULL GROUP BY cr_id)
SELECT CAST(date_trunc('month', incident) AS DATE) AS month, count(*) AS complaints,
       count(*) FILTER (WHERE coalesce(datediff('day', incident, filed) > 365, false)) AS late_complaints
FROM c GROUP BY 1
"""

ACCUSED_STREAM_OFFICER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM complaints_accused WHERE UID IS NOT NULL)
SELECT UID, count(*) AS accused_rows, count(DISTINCT cr_id) AS complaints,
       count(*) FILTER (WHERE final_outcome IS NOT NULL AND NOT contains(lower(final_outcome), 'no action taken')
                        AND NOT contains(lower(final_outcome), 'unknown')) AS sustained
FROM d GROUP BY UID
"""

TRR_STREAM_DAILY_SQL = """
WITH t AS (
  SELECT trr_id, min(d) AS day, max(firearm_used) AS firearm_used, max(taser) AS taser FROM (
    SELECT trr_id, firearm_used, taser,
      CASE WHEN regexp_full_match(trr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trr_date AS DATE) END AS d
    FROM trr_main) WHERE d IS NOT NULL GROUP BY trr_id)
SELECT day, count(*) AS reports, count(*) FILTER (WHERE firearm_used = 1) AS firearm_reports,
       count(*) FILTER (WHERE taser = 1) AS taser_reports
FROM t GROUP BY day
"""

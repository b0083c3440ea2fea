"""Features from the network of officers who are accused together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.outcomes import is_sustained
from riskframe.operators.parties import party_rows
from riskframe.periods import DEFAULT_WINDOW, StudyWindow
from riskframe.plans import sql_parts as q
from riskframe.sources import Sources


def co_accused(named: DataFrame) -> DataFrame:
    """(UID, complaints, colleagues, sustained_colleagues) of each officer.

    ``named`` has one row per complaint and officer on it: cr_id, UID and whether the complaint was ``sustained``
    against that officer. Colleagues are other officers on the same complaints; sustained ones have a sustained
    complaint that does not name the officer.

    No pairs of officers are made, so a complaint that names thousands is no danger: each complaint has a bitmap of
    its officers, and an officer's colleagues are the union of those bitmaps. From the colleagues with any
    sustained complaint, those are taken away whose every sustained complaint names the officer. Colleagues with the
    same sustained complaints are looked at once, by the smallest of these.
    """
    officers = named.groupBy("UID").agg(F.count("*").alias("complaints"), F.bool_or("sustained").alias("guilty"))
    guilty = named.join(officers.select("UID", "guilty"), "UID")
    position = F.bitmap_bit_position("UID")
    crews = guilty.groupBy("cr_id", F.bitmap_bucket_number("UID").alias("bucket")).agg(
        F.bitmap_construct_agg(position).alias("all"),
        F.bitmap_construct_agg(F.when(F.col("guilty"), position)).alias("guilty"),
    )
    near = (
        named.select("cr_id", "UID")
        .join(crews, "cr_id")
        .groupBy("UID", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("all")).alias("all"), F.bitmap_count(F.bitmap_or_agg("guilty")).alias("guilty"))
        .groupBy("UID")
        .agg(F.sum("all").alias("all"), F.sum("guilty").alias("guilty"))
    )

    # officers by the set of their sustained complaints, told by two hashes and the number of complaints
    sizes = named.groupBy("cr_id").agg(F.count("*").alias("size"))
    sustained = named.where("sustained").select("cr_id", "UID")
    own = sustained.join(sizes, "cr_id").groupBy("UID").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("cr_id")).alias("h1"),
        F.bit_xor(F.xxhash64("cr_id", F.lit(1))).alias("h2"),
        F.min(F.struct("size", "cr_id")).alias("smallest"),
    )
    sets = own.groupBy("n", "h1", "h2", F.col("smallest.cr_id").alias("cr_id")).agg(
        F.count("*").alias("officers"), F.min("UID").alias("example")
    )
    on_smallest = sets.join(named.select("cr_id", "UID"), "cr_id").select("example", "n", "officers", "UID")
    their = sustained.select("cr_id", F.col("UID").alias("example"))
    on_all = (
        on_smallest.where("n > 1")
        .join(their, "example")
        .join(named.select("cr_id", "UID"), ["cr_id", "UID"])
        .groupBy("example", "n", "officers", "UID")
        .agg(F.count("*").alias("shared"))
        .where("shared = n")
        .select("UID", "officers")
    )
    always = on_smallest.where("n = 1").select("UID", "officers").union(on_all).groupBy("UID").agg(F.sum("officers").alias("always"))

    # an officer with a sustained complaint is in both numbers, so they cancel out
    return (
        officers.join(near, "UID")
        .join(always, "UID", "left")
        .select(
            "UID",
            "complaints",
            (F.col("all") - 1).alias("colleagues"),
            (near["guilty"] - F.coalesce("always", F.lit(0))).alias("sustained_colleagues"),
        )
    )


def co_accused_exposure(spark: SparkSession, source_dir: str, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each officer accused in the observation period, with the officers accused beside them.

    ``sustained_colleagues`` are those with a sustained complaint of their own that does not name this officer.
    Repeated rows change nothing; rows without a UID name nobody.
    """
    src = Sources(spark, source_dir)
    rows = party_rows(src.complaints, src.complaints_accused, window.t1, accused_columns=("UID", "final_outcome"))
    rows = rows.where(F.col("UID").isNotNull())
    return co_accused(rows.groupBy("cr_id", "UID").agg(F.bool_or(is_sustained("final_outcome")).alias("sustained")))


#: Looks at every pair of officers on a complaint.
CO_ACCUSED_EXPOSURE_SQL = f"""
WITH n AS (
  SELECT cr_id, UID, bool_or(sustained) AS sustained FROM ({q.party_rows(2012, 2014)}) WHERE UID IS NOT NULL GROUP BY ALL),
pair AS (SELECT DISTINCT a.UID, b.UID AS other FROM n a JOIN n b ON a.cr_id = b.cr_id AND a.UID <> b.UID),
elsewhere AS (
  SELECT DISTINCT p.UID, p.other FROM pair p JOIN n ON n.UID = p.other AND n.sustained
  WHERE NOT EXISTS (SELECT 1 FROM n me WHERE me.cr_id = n.cr_id AND me.UID = p.UID))
SELECT UID, count(*) AS complaints, (SELECT count(*) FROM pair p WHERE p.UID = n.UID) AS colleagues,
       (SELECT count(*) FROM elsewhere e WHERE e.UID = n.UID) AS sustained_colleagues
FROM n GROUP BY UID
"""

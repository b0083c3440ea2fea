"""Joins with facts about a key when one key, or null, holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are dealt over.
SPREAD = 16


def join_spread(rows: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "left") -> DataFrame:
    """``rows`` joined with the ``facts`` about their ``key``, few rows for each key.

    The rows of a key are dealt over SPREAD tasks by the hash of ``spread_by``, and the facts go to each of them.
    Null keys match each other and are dealt out in the same way.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int"))
    copies = facts.withColumnRenamed(key, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    same = dealt[key].eqNullSafe(copies["_key"]) & (dealt["_part"] == copies["_copy"])
    return dealt.join(copies, same, how).drop("_part", "_key", "_copy")

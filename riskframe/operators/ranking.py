"""Exact sequence numbers and running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task. The two
operators here split the rows into buckets first, number or accumulate inside each bucket
in parallel, and add per-bucket offsets computed from a table of bucket totals whose size
is the bucket count, not the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Buckets that rows are split into. Fixed, so that a result never depends on the cluster's settings.
BUCKETS = 64


def balanced_folds(
    df: DataFrame,
    label_col: str,
    k: int = 5,
    key_col: str = "UID",
    seed: int = 17,
    buckets: int = BUCKETS,
    fold_col: str = "fold",
) -> DataFrame:
    """Assign each row a fold in ``0..k-1`` so that, within each label, fold sizes differ by at most one.

    Rows get a hash bucket of their key; inside (label, bucket) they are numbered by key, and
    each bucket's numbers are shifted by the count of same-label rows in earlier buckets.
    The result is an exact 0..n-1 numbering per label, taken modulo k.
    """
    bucket = F.pmod(F.xxhash64(F.col(key_col), F.lit(seed)), F.lit(buckets)).alias("_bucket")
    keyed = df.select("*", bucket)
    counts = keyed.groupBy(label_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        label_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(label_col, "_bucket").orderBy(key_col))
    )
    # offsets has (labels x buckets) rows, a bound that does not grow with the data.
    joined = numbered.join(F.broadcast(offsets), [label_col, "_bucket"])
    fold = F.pmod(F.col("_offset") + F.col("_rn") - 1, F.lit(k)).cast("int")
    return joined.withColumn(fold_col, fold).drop("_bucket", "_rn", "_offset")


def descending_running_totals(
    per_value: DataFrame,
    value_col: str,
    count_cols: Sequence[str],
    buckets: int = BUCKETS,
    relative_error: float = 0.001,
) -> DataFrame:
    """For one row per distinct ``value_col``: running sums of ``count_cols`` over values >= it.

    Range buckets come from approximate quantiles of the distinct values (only the cut
    points reach the driver), so each bucket holds about n / buckets distinct values.
    Output columns ``cum_<c>`` are exact.
    """
    shares = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(per_value.approxQuantile(value_col, shares, relative_error)))
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + (F.col(value_col) > F.lit(c)).cast("int")
    keyed = per_value.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in count_cols])
    above = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(above), F.lit(0)).alias(f"_o_{c}") for c in count_cols]
    )
    within = Window.partitionBy("_bucket").orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = keyed.select(
        "*", *[F.sum(c).over(within).alias(f"_r_{c}") for c in count_cols]
    )
    # offsets has one row per bucket: a size bound independent of the data.
    joined = running.join(F.broadcast(offsets), "_bucket")
    out = joined.select(
        *per_value.columns,
        *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in count_cols],
    )
    return out

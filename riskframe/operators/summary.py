"""Summaries of many numeric columns at once, from rows of (feature, value)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_values(rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(``keep``, feature, value) for each value of ``columns`` that is neither null nor NaN."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns])
    found = rows.select(*keep, F.explode(pairs).alias("pair")).select(*keep, "pair.feature", "pair.value")
    return found.where(F.col("value").isNotNull() & ~F.isnan("value"))


#: A quantile is looked for among the values that a sketch places within so many of its own errors.
ACCURACY, MARGIN = 1000, 2


def quantiles(values: DataFrame, at: Mapping[str, float], accuracy: int = ACCURACY) -> DataFrame:
    """(feature, one column per name in ``at``): exact quantiles, interpolated between order statistics.

    A sketch with a known error first says between which two values a quantile must lie. All values below are
    only counted; running counts over the distinct values in between, a few thousandths of all, then
    give its exact place. Features with few values are searched whole. If both bounds are the same value, as with most
    counts, that is the quantile, and nothing is searched.
    """
    margin = MARGIN / accuracy
    shares = [min(max(q + side, 0.0), 1.0) for q in at.values() for side in (-margin, margin)]
    sketch = values.groupBy("feature").agg(
        F.percentile_approx("value", shares, accuracy).alias("cuts"), F.count(F.lit(1)).alias("total")
    )
    many = F.col("total") >= 10 * accuracy

    def searched(k: int, name: str, q: float):
        low = F.when(many & F.lit(q > margin), F.col("cuts")[2 * k]).otherwise(F.lit(float("-inf")))
        high = F.when(many & F.lit(q < 1 - margin), F.col("cuts")[2 * k + 1]).otherwise(F.lit(float("inf")))
        return F.struct(F.lit(name).alias("name"), (F.lit(float(q)) * (F.col("total") - 1)).alias("place"), low.alias("low"), high.alias("high"))

    ranges = sketch.select("feature", F.explode(F.array(*(searched(k, *one) for k, one in enumerate(at.items())))).alias("range"))
    ranges = ranges.select("feature", "range.*")  # one row for each quantile of each column
    settled = ranges.where(F.col("low") == F.col("high")).select("feature", "name", F.col("low").alias("quantile"))
    open_ranges = F.broadcast(ranges.where(F.col("low") < F.col("high")))
    near = values.join(open_ranges, "feature").where(F.col("value") <= F.col("high"))
    counted = near.groupBy("feature", "name", "place", F.when(F.col("value") >= F.col("low"), F.col("value")).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("feature", "name").orderBy(F.asc_nulls_first("value"))
    placed = counted.withColumn("up_to", F.sum("n").over(in_order))
    low = F.min(F.when(F.col("up_to") > F.floor("place"), F.col("value")))
    high = F.min(F.when(F.col("up_to") > F.ceil("place"), F.col("value")))
    found = placed.groupBy("feature", "name").agg((low + (high - low) * F.max(F.col("place") - F.floor("place"))).alias("quantile"))
    return found.unionByName(settled).groupBy("feature").agg(*(F.max(F.when(F.col("name") == name, F.col("quantile"))).alias(name) for name in at))


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, least, quartiles and greatest of each column, nulls and NaN left out.

    A column without values has count 0 and nulls.
    """
    values = long_values(rows, columns)
    stats = values.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = quantiles(values, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(stats, "feature", "left").join(quartiles, "feature", "left").select(
        "feature", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every two columns over the rows where both have a value.

    Pairs with fewer than two such rows, or where one side never varies, are left out. The pairs of a row
    are summed up in its own task; only one line for each pair of columns is shuffled.
    """
    present = F.filter(
        F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value"))
            for c in sorted(columns)
        ]),
        lambda v: v["value"].isNotNull() & ~F.isnan(v["value"]),
    )
    pairs = (
        rows.select(present.alias("values"))
        .select("values", F.posexplode("values").alias("place", "a"))
        .select("a", F.explode(F.slice("values", F.col("place") + 2, F.size("values"))).alias("b"))
    )
    found = pairs.groupBy(F.col("a.feature").alias("feature_a"), F.col("b.feature").alias("feature_b")).agg(
        F.count(F.lit(1)).alias("officers"),
        F.try_divide(
            F.covar_pop("a.value", "b.value"), F.stddev_pop("a.value") * F.stddev_pop("b.value")
        ).alias("correlation"),
        *[F.min(f"{side}.value").alias(f"least_{side}") for side in "ab"],
        *[F.max(f"{side}.value").alias(f"most_{side}") for side in "ab"],
    )
    varied = (F.col("least_a") < F.col("most_a")) & (F.col("least_b") < F.col("most_b"))
    return found.where(varied).select(
        "feature_a",
        "feature_b",
        "officers",
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation")).alias("correlation"),
    )


def greatest_gap(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(``keys``, officers_before, officers, distance): how far two sets of values lie apart, for each of ``keys``.

    ``values`` has ``keys``, value, and ``later``, which says the set. The distance is the largest difference, over
    all numbers, between the shares of both sets that are at most that number; null if a set is empty.
    """
    counted = values.groupBy(*keys, "value").agg(F.count_if(~F.col("later")).alias("a"), F.count_if("later").alias("b"))
    totals = counted.groupBy(*keys).agg(F.sum("a").alias("officers_before"), F.sum("b").alias("officers"))
    in_order = Window.partitionBy(*keys).orderBy("value")
    running = counted.select(*keys, F.sum("a").over(in_order).alias("a"), F.sum("b").over(in_order).alias("b")).join(totals, list(keys))
    gap = F.abs(F.try_divide("a", "officers_before") - F.try_divide("b", "officers"))
    return running.groupBy(*keys, "officers_before", "officers").agg(F.max(gap).alias("distance"))

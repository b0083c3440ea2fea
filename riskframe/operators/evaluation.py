"""Classification metrics over scored rows, each as one distributed aggregation.

Scored rows carry a boolean ``label``, a probability of the positive class ``probability``
and (where a fixed threshold applies) a boolean ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import BUCKETS, descending_running_totals

DEFAULT_CUTOFFS: tuple[float, ...] = (0, 0.00001, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)


def positive_probability(prob_vector: str = "probability") -> Column:
    return vector_to_array(F.col(prob_vector))[1]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (the convention for an empty prediction set)."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """population, positives, predicted, tp, fp, fn, tn in one pass."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if(y).alias("positives"),
        F.count_if(p).alias("predicted"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )


def _rates(tp: Column, fp: Column, fn: Column, tn: Column) -> tuple[Column, Column, Column]:
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    specificity = safe_ratio(tn, tn + fp)
    return precision, recall, (recall + specificity) / 2


def group_error_rates(scored: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How often each group of each attribute is wrongly flagged or missed; a null attribute is the group 'None'.

    recall is null for a group without positives, false_positive_rate for one without negatives.
    """
    groups = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a), F.lit("None")).alias("value")) for a in attributes
    ])
    rows = scored.select("label", "prediction", F.explode(groups).alias("g"))
    y, p = F.col("label"), F.col("prediction")
    return rows.groupBy("g.attribute", "g.value").agg(
        F.count(F.lit(1)).alias("officers"),
        F.count_if(y).alias("positives"),
        F.count_if(p).alias("flagged"),
        F.try_divide(F.count_if(y & p), F.count_if(y)).alias("recall"),
        F.try_divide(F.count_if(~y & p), F.count_if(~y)).alias("false_positive_rate"),
    )


def class_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """precision, recall, f1, support and balanced accuracy of the positive class."""
    c = confusion_counts(scored, label, prediction)
    precision, recall, balanced = _rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    c = c.select("tp", "fn", precision.alias("precision"), recall.alias("recall"), balanced.alias("balanced_accuracy"))
    f1 = safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return c.select(
        "precision", "recall", f1.alias("f1"), (F.col("tp") + F.col("fn")).alias("support"), "balanced_accuracy"
    )


def threshold_sweep(
    scored: DataFrame, cutoffs: Sequence[float] = DEFAULT_CUTOFFS, label: str = "label", score: str = "probability"
) -> DataFrame:
    """Precision, recall and balanced accuracy when predicting ``score > cutoff``, per cutoff.

    All cutoffs are evaluated in one aggregation (four conditional counts per cutoff), then
    unpivoted to one row per cutoff.
    """
    y, s = F.col(label), F.col(score)
    aggs = []
    for i, c in enumerate(cutoffs):
        hit = s > F.lit(float(c))
        aggs += [
            F.count_if(y & hit).alias(f"tp{i}"),
            F.count_if(~y & hit).alias(f"fp{i}"),
            F.count_if(y & ~hit).alias(f"fn{i}"),
            F.count_if(~y & ~hit).alias(f"tn{i}"),
        ]
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(float(c)).alias("cutoff"),
            F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
            F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn"),
        )
        for i, c in enumerate(cutoffs)
    ])).alias("r")
    long = wide.select(rows).select("r.*")
    precision, recall, balanced = _rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return long.select("cutoff", precision.alias("precision"), recall.alias("recall"),
                       balanced.alias("balanced_accuracy"))


def pr_curve(scored: DataFrame, label: str = "label", score: str = "probability", buckets: int = BUCKETS) -> DataFrame:
    """One point per distinct score s: precision and recall when predicting ``score >= s``.

    Rows are first counted per distinct score, then accumulated from the top score down
    with bucketed running totals (no single-task window over all scores).
    """
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")
    )
    cum = descending_running_totals(per_score, "threshold", ["pos", "neg"], buckets=buckets)
    # The number of positives is one scalar; it is fetched once rather than joined to every row.
    total_pos = per_score.agg(F.coalesce(F.sum("pos"), F.lit(0))).first()[0]
    return cum.select(
        "threshold",
        safe_ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        safe_ratio(F.col("cum_pos"), F.lit(total_pos)).alias("recall"),
        "pos",
    )


def average_precision(curve: DataFrame) -> DataFrame:
    """Sum over distinct scores (descending) of (R_n - R_(n-1)) * P_n, without interpolation.

    R_n - R_(n-1) is the share of positives scored exactly s_n, so the sum is one aggregate.
    """
    total = F.sum("pos")
    return curve.agg(
        F.when(total > 0, F.sum(F.col("pos") * F.col("precision")) / total).otherwise(F.lit(0.0)).alias(
            "average_precision"
        )
    )

"""The fixed-setting forest on every rolling window: does it hold a year later, and what does it look at?

The officers of all windows come from one feature table of the whole history. Each window's model has its own
preparation, learned on the officers it is fitted on; windows are fitted side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.blocks import SHARE_PREFIX
from riskframe.operators.evaluation import class_report, confusion_counts
from riskframe.operators.prep import PrepParams, apply_prep, assemble, fit_prep, in_test
from riskframe.operators.summary import greatest_gap, long_values
from riskframe.periods import StudyWindow
from riskframe.plans import modeling as mdl
from riskframe.plans.features import ATTRIBUTES, TARGET, source_tag
from riskframe.plans.model_jobs import BASE_CONTINUOUS, CATEGORICAL, save_model, saved_model
from riskframe.plans.sliding import WINDOW_COLUMNS, sliding_window_features
from riskframe.plans.storage import read_if_written, write_and_read
from riskframe.session import store_path

#: Windows that are fitted at a time; each fit is a Spark job of its own.
SIDE_BY_SIDE = 8


def window_officers(spark: SparkSession, source_dir: str) -> tuple[DataFrame, list[StudyWindow]]:
    """The stored feature rows of all rolling windows, and the windows by target year."""
    rows = write_and_read(spark, sliding_window_features(spark, source_dir), "window_features", source_tag(source_dir), partition_by=["target_first"])
    windows = rows.select(*WINDOW_COLUMNS).distinct().collect()  # one for each year of the history
    return rows, sorted((StudyWindow(*w) for w in windows), key=lambda w: w.target_first)


def of_window(rows: DataFrame, window: StudyWindow) -> DataFrame:
    return rows.where(F.col("target_first") == window.target_first)


def fit_window(officers: DataFrame) -> tuple[PrepParams, mdl.ForestModel] | None:
    """Preparation and forest learned on ``officers``; None if they all have the same label.

    A feature without any value counts as 0 everywhere.
    """
    label = F.col(TARGET).cast("double").alias(mdl.LABEL)
    if not all(mdl.label_counts(officers.select(label))):
        return None
    numeric = [c for c in officers.columns if c not in (*ATTRIBUTES, *WINDOW_COLUMNS, TARGET)]
    params = fit_prep(officers, [*BASE_CONTINUOUS, *numeric], CATEGORICAL, scale=True)
    params = replace(params, medians={c: 0.0 if m is None else m for c, m in params.medians.items()})
    prepared = assemble(apply_prep(officers, params, keep=("UID", label)), params)
    matrix = mdl.fixed_layout(prepared.select("UID", mdl.LABEL, mdl.FEATURES)).cache()
    model = mdl.fit(mdl.BEST_FOREST, matrix)
    matrix.unpersist()
    return params, model


def side_by_side(work: Callable, windows: Iterable) -> list:
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return [row for row in pool.map(work, windows) if row is not None]


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the officers' values of each numeric feature moved from each rolling window to the next.

    Distances lie between 0 and 1; officers without a value are left out. Shares of victims that no officer has in
    either window are no features there.
    """
    rows, windows = window_officers(spark, source_dir)
    rows = rows.withColumnRenamed("suspension_days_total", "suspension_length")
    numeric = [c for c in rows.columns if c not in (*ATTRIBUTES, *WINDOW_COLUMNS, TARGET)]
    names = ["birth_year", "start_date_timestamp", *numeric]
    years = {w.target_first for w in windows}
    compared = [(year, name) for year in sorted(years) if year - 1 in years for name in names]
    values = long_values(rows, names, keep=["target_first"])
    # each window is the later one of a pair and the earlier one of the next
    sides = F.array(*(F.struct((F.col("target_first") + ahead).alias("target_year"), F.lit(not ahead).alias("later")) for ahead in (0, 1)))
    paired = values.select("feature", "value", F.explode(sides).alias("side")).select("feature", "value", "side.*")
    gaps = greatest_gap(paired, ["target_year", "feature"])
    unseen = paired.groupBy("target_year", "feature").agg(F.max("value").alias("most")).where(
        F.col("feature").startswith(SHARE_PREFIX) & (F.col("most") == 0)
    )
    pairs = spark.createDataFrame(compared, "target_year int, feature string")
    zero = (F.coalesce(c, F.lit(0)).alias(c) for c in ("officers_before", "officers"))
    return (
        pairs.join(unseen, ["target_year", "feature"], "left_anti")
        .join(gaps, ["target_year", "feature"], "left")
        .select("target_year", "feature", *zero, "distance")
    )


def window_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the forest on all officers of each rolling window and test it on those of the next one.

    One row per tested window. Nothing of the tested window but its officers' features reaches a score. A window
    whose officers all have the same label tests no other.
    """
    rows, windows = window_officers(spark, source_dir)

    def test(pair: tuple[StudyWindow, StudyWindow]) -> tuple | None:
        before, after = pair
        if after.target_first != before.target_first + 1 or (fitted := fit_window(of_window(rows, before))) is None:
            return None
        params, model = fitted
        later = apply_prep(of_window(rows, after), params, keep=("UID", F.col(TARGET).alias(mdl.LABEL)))
        counts = confusion_counts(mdl.score(model, assemble(later, params))).first()
        recall, precision, balanced = mdl.rates(counts.tp, counts.fp, counts.fn, counts.tn)
        found = (counts.population, counts.positives, counts.predicted, counts.tp, precision, recall, balanced)
        return before.target_first, after.target_first, *found

    return spark.createDataFrame(
        side_by_side(test, zip(windows, windows[1:])),
        "train_year int, test_year int, officers long, positives long, flagged long, true_positives long, "
        "precision double, recall double, balanced_accuracy double",
    )


def feature_importance_export(spark: SparkSession, source_dir: str, target_years: Iterable[int] | None = None) -> DataFrame:
    """Fit the forest on the training officers of each rolling window, save it, and store what it looks at.

    The stored table has one row per window and model feature. Running a window again, or only those of
    ``target_years``, replaces the rows of these windows and no others.
    """
    rows, windows = window_officers(spark, source_dir)
    chosen = windows if target_years is None else [w for w in windows if w.target_first in set(target_years)]

    def explain(window: StudyWindow) -> list[tuple] | None:
        fitted = fit_window(of_window(rows, window).where(~in_test("UID")))
        if fitted is None:
            return None
        params, model = fitted
        save_model(spark, model, params, "forest_fixed_window", source_dir, window)
        shares = zip(params.feature_names(), model.featureImportances.toArray().tolist(), strict=True)
        ranked = sorted(shares, key=lambda s: (-s[1], s[0]))
        return [(window.obs_first, window.obs_last, name, share, rank, window.target_first) for rank, (name, share) in enumerate(ranked, 1)]

    schema = "observation_start int, observation_end int, feature string, importance double, rank int, target_year int"
    found = spark.createDataFrame([row for rows in side_by_side(explain, chosen) for row in rows], schema)
    path = store_path(spark, "models", "forest_fixed_window", source_tag(source_dir), "importances")
    found.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("target_year").parquet(path)
    return spark.read.schema(schema).parquet(path).select(
        "observation_start", "observation_end", "target_year", "feature", "importance", "rank"
    )


DECISIONS = (
    "target_year int, service_year int, test_officers long, positives long, service_balanced_accuracy double, "
    "candidate_balanced_accuracy double, replaced boolean"
)


def yearly_model_renewal(spark: SparkSession, source_dir: str, up_to: int | None = None) -> DataFrame:
    """Each year, fit a candidate on the newest window and put it into service if it beats the forest there.

    Both are compared by balanced accuracy on the window's test officers. The stored decisions say which forest is in
    service; a later run decides only windows that have no decision yet. ``up_to`` leaves out later target years.
    """
    rows, windows = window_officers(spark, source_dir)
    windows = [w for w in windows if up_to is None or w.target_first <= up_to]
    by_year = {w.target_first: w for w in windows}
    path = store_path(spark, "models", "forest_in_service", source_tag(source_dir), "decisions")
    stored = read_if_written(spark, path, DECISIONS)
    decided = {} if stored is None else {r.target_year: r for r in stored.collect()}  # one row for each year

    def candidate(window: StudyWindow) -> int | None:
        if window.target_first in decided or saved_model(spark, "forest_candidate", source_dir, window):
            return window.target_first
        fitted = fit_window(of_window(rows, window).where(~in_test("UID")))
        if fitted is None:
            return None
        save_model(spark, fitted[1], fitted[0], "forest_candidate", source_dir, window)
        return window.target_first

    def accuracy(year: int, officers: DataFrame) -> float:
        version = saved_model(spark, "forest_candidate", source_dir, by_year[year])
        params = PrepParams.load(spark, f"{version}/params")
        prepared = assemble(apply_prep(officers, params, keep=("UID", F.col(TARGET).alias(mdl.LABEL))), params)
        return class_report(mdl.score(mdl.ForestModel.load(f"{version}/model"), prepared)).first().balanced_accuracy

    able = side_by_side(candidate, windows)
    service, new = None, []
    for window in windows:
        year = window.target_first
        if service is None:  # the first candidate enters service without a contest
            service = year if year in able else None
            continue
        if year in decided:
            service = year if decided[year].replaced else service
            continue
        officers = of_window(rows, window).where(in_test("UID"))
        counts = officers.agg(F.count("*"), F.count_if(TARGET)).first()
        before = accuracy(service, officers)
        after = accuracy(year, officers) if year in able else None
        replaced = after is not None and after > before
        new.append((year, service, *counts, before, after, replaced))
        service = year if replaced else service
    spark.createDataFrame(new, DECISIONS).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(DECISIONS).parquet(path)

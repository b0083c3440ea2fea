"""Model jobs: split, preparation, the model matrix, grid searches, fixed fits, evaluation, scoring.

The prepared matrix is written to the store once per session and input folder and read
back for every fit (lineage cut: a lost executor re-reads the matrix, it does not rebuild
the feature table). Fitted models are saved with their preparation parameters.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import evaluation as ev
from riskframe.operators.parties import party_rows, with_party_flags
from riskframe.operators import blocks
from riskframe.operators.prep import PrepParams, apply_prep, assemble, fit_prep, in_test, in_test_sql
from riskframe.operators.ranking import balanced_folds
from riskframe.operators.spine import population
from riskframe.periods import DEFAULT_WINDOW, StudyWindow
from riskframe.plans import modeling as mdl
from riskframe.plans.features import TARGET, build_features, feature_table_path_parts, source_tag
from riskframe.plans.officer_jobs import RULE_WINDOW, rule_flag
from riskframe.plans.storage import read_if_written, write_and_read, write_table
from riskframe.session import store_path
from riskframe.sources import Sources

W = DEFAULT_WINDOW
BASE_CONTINUOUS: tuple[str, ...] = ("birth_year", "start_date_timestamp", "male")
CATEGORICAL: tuple[str, ...] = ("race",)
K_FOLDS = 5


# ----------------------------------------------------------------------------- split and preparation


def _population(spark: SparkSession, source_dir: str, window: StudyWindow) -> DataFrame:
    src = Sources(spark, source_dir)
    pop = population(src.officer_profiles, src.complaints, src.complaints_accused, window)
    return pop.withColumn("in_test", in_test("UID"))


def train_test_split(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Each officer of the window's population with its train/test side (a hash of its UID)."""
    return _population(spark, source_dir, window).select("UID", "in_test")


_PREP_DEMO = ("birth_year", "start_date_timestamp")


def impute_median(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """birth_year and start_date_timestamp with nulls replaced by the training median."""
    pop = _population(spark, source_dir, window).withColumn(
        "start_date_timestamp", F.col("start_date_timestamp").cast("double")
    )
    params = fit_prep(pop.where(~F.col("in_test")), _PREP_DEMO, categorical=(), scale=False)
    return apply_prep(pop, params, keep=("UID", "in_test"))


def normalize_features(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """birth_year and start_date_timestamp, median-filled then standardised with training mean and deviation."""
    pop = _population(spark, source_dir, window).withColumn(
        "start_date_timestamp", F.col("start_date_timestamp").cast("double")
    )
    params = fit_prep(pop.where(~F.col("in_test")), _PREP_DEMO, categorical=(), scale=True)
    return apply_prep(pop, params, keep=("UID", "in_test"))


def one_hot_encode(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Long form race indicators: one row per (officer, training category)."""
    pop = _population(spark, source_dir, window)
    params = fit_prep(pop.where(~F.col("in_test")), (), categorical=("race",), scale=False)
    names = params.indicator_names()
    wide = apply_prep(pop, params, keep=("UID", "in_test"))
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").alias("value")) for n in names]))
    return wide.select("UID", "in_test", pairs.alias("p")).select("UID", "in_test", "p.feature", "p.value")


def stratified_folds(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Training officers with their target-period label and a fold 0..4 balanced within each label."""
    src = Sources(spark, source_dir)
    pop = _population(spark, source_dir, window).where(~F.col("in_test")).select("UID")
    label = blocks.severe_label(with_party_flags(party_rows(src.complaints, src.complaints_accused, window.t2)))
    labelled = pop.join(label, "UID", "left").select(
        "UID", F.coalesce(F.col(TARGET), F.lit(False)).alias("label")
    )
    return balanced_folds(labelled, "label", K_FOLDS).select("UID", "label", "fold")


# ----------------------------------------------------------------------------- the model matrix


@dataclass
class Matrix:
    table: DataFrame  # UID, in_test, label, fold, prepared columns, features vector
    params: PrepParams

    @property
    def train(self) -> DataFrame:
        return self.table.where(~F.col("in_test"))

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("in_test"))

    @property
    def feature_names(self) -> list[str]:
        return self.params.feature_names()


_MATRICES: dict[tuple, Matrix] = {}


def build_matrix(
    spark: SparkSession,
    source_dir: str,
    window: StudyWindow = W,
    scale: bool = True,
    continuous: Sequence[str] | None = None,
    categorical: Sequence[str] = CATEGORICAL,
) -> Matrix:
    """Feature table -> split -> train-only median fill -> (scaling) -> race indicators -> label, folds.

    ``continuous`` and ``categorical`` choose the features; without the first, all numeric ones are taken.
    Written once per session and choice to ``<store>/matrix/...`` and cached in memory for the fits.
    """
    chosen = None if continuous is None else tuple(continuous)
    key = (spark.sparkContext.applicationId, source_dir, window, scale, chosen, tuple(categorical))
    if key in _MATRICES:
        return _MATRICES[key]
    ff = build_features(Sources(spark, source_dir), window)
    feats = write_and_read(spark, ff.df, *feature_table_path_parts(source_dir, window))
    taken = [*BASE_CONTINUOUS, *ff.continuous] if continuous is None else list(continuous)
    df = feats.withColumn("in_test", in_test("UID"))
    params = fit_prep(df.where(~F.col("in_test")), taken, categorical, scale=scale)
    prepared = apply_prep(
        df, params, keep=("UID", "in_test", F.col(TARGET).cast("double").alias(mdl.LABEL))
    )
    folds = balanced_folds(prepared.where(~F.col("in_test")).select("UID", mdl.LABEL), mdl.LABEL, K_FOLDS)
    with_folds = prepared.join(folds.select("UID", mdl.FOLD), "UID", "left")
    parts = ("matrix", source_tag(source_dir), window.label, "scaled" if scale else "raw")
    stored = write_and_read(spark, with_folds, *parts)
    table = assemble(stored, params).cache()
    m = Matrix(table, params)
    _MATRICES[key] = m
    return m


def model_matrix(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """The prepared (scaled) matrix: UID, in_test, label, fold and every model-input column."""
    m = build_matrix(spark, source_dir, window, scale=True)
    return m.table.drop(mdl.FEATURES)


# ----------------------------------------------------------------------------- saving models

VERSIONS = T.StructType([T.StructField("version", T.StringType())])


def model_dir(spark: SparkSession, name: str, source_dir: str, window: StudyWindow) -> str:
    return store_path(spark, "models", name, source_tag(source_dir), window.label)


def save_model(spark: SparkSession, model, params: PrepParams, name: str, source_dir: str, window: StudyWindow) -> str:
    """Store a model and its preparation as one new version, listed only when both are complete."""
    path = model_dir(spark, name, source_dir, window)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    model.write().save(f"{path}/{version}/model")
    params.save(spark, f"{path}/{version}/params")
    spark.createDataFrame([(version,)], VERSIONS).write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{version}"


def saved_model(spark: SparkSession, name: str, source_dir: str, window: StudyWindow) -> str | None:
    """The folder of the newest complete version, or None if there is none."""
    path = model_dir(spark, name, source_dir, window)
    versions = read_if_written(spark, f"{path}/versions", VERSIONS)
    newest = versions.agg(F.max("version")).first()[0] if versions is not None else None
    return newest and f"{path}/{newest}"


def _fit_on_train(m: Matrix, candidate: mdl.Candidate):
    return mdl.fit(candidate, mdl.fixed_layout(m.train))


# ----------------------------------------------------------------------------- fixed forest and evaluation


_FIXED_FORESTS: dict = {}


def _fixed_forest(spark: SparkSession, source_dir: str, window: StudyWindow, save: bool = True):
    """The fixed-setting forest on the session's matrix, fitted (and saved) once per session.

    The fit is seeded and the matrix is the same for every evaluation job of a session, so
    the sweep, curve and report jobs share one model instead of refitting it.
    """
    m = build_matrix(spark, source_dir, window, scale=True)
    key = (spark.sparkContext.applicationId, source_dir, window)
    if key not in _FIXED_FORESTS:
        _FIXED_FORESTS[key] = [_fit_on_train(m, mdl.BEST_FOREST), False]
    entry = _FIXED_FORESTS[key]
    if save and not entry[1]:
        save_model(spark, entry[0], m.params, "forest_fixed", source_dir, window)
        entry[1] = True
    return m, entry[0]


def _fixed_forest_scores(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    m, model = _fixed_forest(spark, source_dir, window)
    scored = mdl.score(model, m.test)
    return scored.select("UID", (F.col(mdl.LABEL) == 1.0).alias("label"), "probability", "prediction")


def forest_fixed_fit(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Fit the published best forest on training officers, save it, and score the test officers."""
    return _fixed_forest_scores(spark, source_dir, window)


def confusion_counts(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Confusion counts of the fixed forest on test officers (probability > 0.5)."""
    return ev.confusion_counts(_fixed_forest_scores(spark, source_dir, window))


def class_report(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Precision, recall, F1, support and balanced accuracy of the fixed forest on test officers."""
    return ev.class_report(_fixed_forest_scores(spark, source_dir, window))


def group_error_rates(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Fairness audit: how often the fixed forest wrongly flags or misses test officers, by race and by gender."""
    people = Sources(spark, source_dir).officer_profiles.select("UID", "race", "gender")
    scored = _fixed_forest_scores(spark, source_dir, window).join(people, "UID", "left")
    return ev.group_error_rates(scored, ("race", "gender"))


def threshold_sweep(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Fixed-forest test metrics at the fourteen probability cutoffs (strict ``>``)."""
    return ev.threshold_sweep(_fixed_forest_scores(spark, source_dir, window))


def pr_curve(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Fixed-forest precision-recall curve on test officers, one point per distinct score."""
    return ev.pr_curve(_fixed_forest_scores(spark, source_dir, window)).drop("pos")


def average_precision(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Fixed-forest average precision on test officers (no interpolation)."""
    return ev.average_precision(ev.pr_curve(_fixed_forest_scores(spark, source_dir, window)))


#: Each test of the target period on its own, and all of them together.
TARGETS: dict[str, Sequence[str]] = {test: (test,) for test in blocks.TARGET_TESTS} | {TARGET: blocks.TARGET_TESTS}


def compare_targets(
    spark: SparkSession, source_dir: str, window: StudyWindow = W, targets: Mapping[str, Sequence[str]] = TARGETS
) -> DataFrame:
    """How well the fixed-setting forest foretells other targets, each an OR of per-officer tests.

    One row per target: officers and positives of the whole population, metrics on test officers. The metrics
    are null where all training officers have the same label.
    """
    src = Sources(spark, source_dir)
    m = build_matrix(spark, source_dir, window, scale=True)
    tests = blocks.target_flags(with_party_flags(party_rows(src.complaints, src.complaints_accused, window.t2)))
    tests = write_and_read(spark, tests, "target_tests", source_tag(source_dir), window.label)
    unlabelled = m.table.drop(mdl.LABEL).join(tests, "UID", "left")
    rows = []
    for name, chosen in targets.items():
        one = replace(m, table=unlabelled.withColumn(mdl.LABEL, blocks.any_of(chosen).cast("double")))
        positives, negatives = mdl.label_counts(one.table)
        metrics = (None, None, None)
        if all(mdl.label_counts(one.train)):
            scored = mdl.score(_fit_on_train(one, mdl.BEST_FOREST), one.test)
            report = ev.class_report(scored.withColumn("label", F.col(mdl.LABEL) == 1.0)).first()
            metrics = (report.precision, report.recall, report.balanced_accuracy)
        rows.append((name, positives + negatives, positives, *metrics))
    return spark.createDataFrame(
        rows, "target string, officers long, positives long, precision double, recall double, balanced_accuracy double"
    )


def default_feature_sets(numeric: Sequence[str]) -> dict[str, tuple[Sequence[str], Sequence[str]]]:
    """The published features, the same with the officer's rank, and the same without race and gender."""
    published = [*BASE_CONTINUOUS, *numeric]
    neutral = [c for c in published if c != "male" and not c.startswith(blocks.SHARE_PREFIX)]
    return {
        "published": (published, CATEGORICAL),
        "with_rank": (published, (*CATEGORICAL, "cleaned_rank")),
        "no_race_or_gender": (neutral, ()),
    }


def compare_feature_sets(
    spark: SparkSession,
    source_dir: str,
    window: StudyWindow = W,
    sets: Mapping[str, tuple[Sequence[str], Sequence[str]]] | None = None,
) -> DataFrame:
    """How well the fixed-setting forest does with each named set of (continuous, categorical) features."""
    if sets is None:
        sets = default_feature_sets(build_features(Sources(spark, source_dir), window).continuous)
    rows = []
    for name, (continuous, categorical) in sets.items():
        m = build_matrix(spark, source_dir, window, continuous=continuous, categorical=categorical)
        scored = mdl.score(_fit_on_train(m, mdl.BEST_FOREST), m.test).withColumn("label", F.col(mdl.LABEL) == 1.0).cache()
        counts, report = ev.confusion_counts(scored).first(), ev.class_report(scored).first()
        scored.unpersist()
        rows.append((
            name, counts.population, counts.positives, counts.predicted,
            report.precision, report.recall, report.balanced_accuracy,
        ))
    return spark.createDataFrame(
        rows,
        "feature_set string, test_officers long, positives long, flagged long, precision double, recall double, "
        "balanced_accuracy double",
    )


def _ranked(spark: SparkSession, names: Sequence[str], values: Sequence[float], col: str) -> DataFrame:
    order = sorted(range(len(names)), key=lambda i: (-abs(values[i]), names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(names[i], float(values[i]), rank[i]) for i in range(len(names))]
    schema = T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField(col, T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, schema)


def rf_importance(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Impurity-based importances of the fixed forest per model input, largest first; also written as CSV."""
    m, model = _fixed_forest(spark, source_dir, window)
    imp = model.featureImportances.toArray().tolist()
    out = _ranked(spark, m.feature_names, imp, "importance").orderBy("rank")
    write_table_csv(spark, out, "reports", "rf_importance", source_tag(source_dir), window.label)
    return out


def write_table_csv(spark: SparkSession, df: DataFrame, *parts: str) -> str:
    path = store_path(spark, *parts)
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


# ----------------------------------------------------------------------------- rule versus model


def rule_vs_model(spark: SparkSession, source_dir: str, window: StudyWindow = RULE_WINDOW) -> DataFrame:
    """Population, flagged and flagged-with-severe-complaint counts for the rule and for the fixed forest."""
    src = Sources(spark, source_dir)
    rule = rule_flag(spark, source_dir, window)
    label = blocks.severe_label(with_party_flags(party_rows(src.complaints, src.complaints_accused, window.t2)))
    rule_rows = rule.join(label, "UID", "left").select(
        F.lit("rule").alias("method"),
        F.col("flagged"),
        F.coalesce(F.col(TARGET), F.lit(False)).alias("positive"),
    )
    model_rows = _fixed_forest_scores(spark, source_dir, window).select(
        F.lit("model").alias("method"), F.col("prediction").alias("flagged"), F.col("label").alias("positive")
    )
    both = rule_rows.unionByName(model_rows)
    return both.groupBy("method").agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if("flagged").alias("flagged"),
        F.count_if(F.col("flagged") & F.col("positive")).alias("flagged_positive"),
    )


# ----------------------------------------------------------------------------- grid searches


def _cv_rows(results: Sequence[mdl.CvResult]) -> list[tuple]:
    return [(r.mean_recall, r.mean_precision, r.mean_balanced_accuracy, r.chosen) for r in results]


def run_grid_search(
    spark: SparkSession,
    source_dir: str,
    family: str,
    window: StudyWindow = W,
    scale: bool | None = None,
    grid: Sequence[mdl.Candidate] | None = None,
    parallelism: int | None = None,
):
    """Cross-validate a family's grid on training officers, refit the choice on all train and save it."""
    if scale is None:
        scale = family not in ("decision_tree", "forest")
    m = build_matrix(spark, source_dir, window, scale=scale)
    candidates = list(grid) if grid is not None else mdl.FULL_GRIDS[family]()
    results = mdl.cross_validate(m.train, candidates, K_FOLDS, parallelism)
    model = _fit_on_train(m, mdl.chosen(results))
    save_model(spark, model, m.params, f"cv_{family}", source_dir, window)
    return m, results, model


_METRIC_FIELDS = [
    T.StructField("mean_recall", T.DoubleType()),
    T.StructField("mean_precision", T.DoubleType()),
    T.StructField("mean_balanced_accuracy", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
]


def cv_logistic(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Logistic regression grid (penalty x C) by cross-validated recall, on the scaled matrix."""
    _, results, _ = run_grid_search(spark, source_dir, "logistic", window)
    rows = [(r.candidate.get("penalty"), r.candidate.get("C"), *m) for r, m in zip(results, _cv_rows(results))]
    schema = T.StructType([T.StructField("penalty", T.StringType()), T.StructField("C", T.DoubleType()), *_METRIC_FIELDS])
    return spark.createDataFrame(rows, schema)


def cv_naive_bayes(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Cross-validated Gaussian naive Bayes (priors from the training labels), on the scaled matrix."""
    _, results, _ = run_grid_search(spark, source_dir, "naive_bayes", window)
    rows = [("gaussian_nb", *m) for m in _cv_rows(results)]
    schema = T.StructType([T.StructField("model", T.StringType()), *_METRIC_FIELDS])
    return spark.createDataFrame(rows, schema)


def _tree_schema(with_trees: bool) -> T.StructType:
    fields = [
        T.StructField("criterion", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_samples_split", T.IntegerType()),
    ]
    if with_trees:
        fields.append(T.StructField("trees", T.IntegerType()))
    return T.StructType(fields + _METRIC_FIELDS)


def cv_decision_tree(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Decision tree grid (criterion x depth x split minimum) by cross-validated recall, unscaled features."""
    _, results, _ = run_grid_search(spark, source_dir, "decision_tree", window)
    rows = [
        (r.candidate.get("criterion"), r.candidate.get("max_depth"), r.candidate.get("min_samples_split"), *m)
        for r, m in zip(results, _cv_rows(results))
    ]
    return spark.createDataFrame(rows, _tree_schema(False))


def cv_forest(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Class-balanced random forest grid by cross-validated recall, unscaled features."""
    _, results, _ = run_grid_search(spark, source_dir, "forest", window)
    rows = [
        (r.candidate.get("criterion"), r.candidate.get("max_depth"), r.candidate.get("min_samples_split"),
         r.candidate.get("trees"), *m)
        for r, m in zip(results, _cv_rows(results))
    ]
    return spark.createDataFrame(rows, _tree_schema(True))


def cv_four_models(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """All four families' grids on one scaled matrix: every candidate with its metrics and the choices."""
    rows = []
    for family in ("logistic", "naive_bayes", "decision_tree", "forest"):
        _, results, _ = run_grid_search(spark, source_dir, family, window, scale=True)
        rows += [(family, r.candidate.params_text(), *m) for r, m in zip(results, _cv_rows(results))]
    schema = T.StructType([T.StructField("family", T.StringType()), T.StructField("params", T.StringType()),
                           *_METRIC_FIELDS])
    return spark.createDataFrame(rows, schema)


def logistic_coefficients(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Named coefficients of the chosen, refit logistic model (largest magnitude first) and its intercept."""
    m, _, model = run_grid_search(spark, source_dir, "logistic", window)
    coef = model.coefficients.toArray().tolist()
    ranked = _ranked(spark, m.feature_names, coef, "coefficient")
    intercept = spark.createDataFrame([("intercept", float(model.intercept), None)], ranked.schema)
    return ranked.unionByName(intercept)


def naive_bayes_params(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per class and feature: Gaussian naive Bayes mean, variance and class prior learned on training officers."""
    m = build_matrix(spark, source_dir, window, scale=True)
    model = NaiveBayes(featuresCol=mdl.FEATURES, labelCol=mdl.LABEL, modelType="gaussian").fit(m.train)
    theta = model.theta.toArray()
    sigma = model.sigma.toArray()
    prior = model.pi.toArray()
    import math

    rows = []
    for ci in range(theta.shape[0]):
        for fi, name in enumerate(m.feature_names):
            rows.append((bool(ci == 1), name, float(theta[ci][fi]), float(sigma[ci][fi]), float(math.exp(prior[ci]))))
    schema = T.StructType([
        T.StructField("label", T.BooleanType()), T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()), T.StructField("variance", T.DoubleType()),
        T.StructField("prior", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def base_tree_rules(spark: SparkSession, source_dir: str, window: StudyWindow = W, max_depth: int = 30) -> DataFrame:
    """Fit one unweighted decision tree on the training matrix and list its nodes as readable rules.

    One row per node: its number and depth, the conditions that lead to it, the officers there, the share of them
    with a severe complaint, what the tree says, and whether it stops there. The tree grows until its leaves are
    pure; 30 is the greatest depth that Spark allows.
    """
    m = build_matrix(spark, source_dir, window, scale=False)
    model = DecisionTreeClassifier(
        featuresCol=mdl.FEATURES, labelCol=mdl.LABEL, maxDepth=max_depth, seed=mdl.TREE_SEED
    ).fit(m.train)
    nodes = {n.id: n for n in mdl.saved_nodes(model).itertuples()}
    rows, open_nodes = [], [(0, ())]
    while open_nodes:
        number, conditions = open_nodes.pop()
        node = nodes[number]
        rows.append((
            number, len(conditions), " AND ".join(conditions) or "all officers", int(node.rows), float(node.vote), node.prediction == 1.0, node.left < 0,
        ))
        if node.left >= 0:
            name = m.feature_names[node.feature]
            open_nodes.append((node.right, (*conditions, f"{name} > {node.threshold:g}")))
            open_nodes.append((node.left, (*conditions, f"{name} <= {node.threshold:g}")))
    return spark.createDataFrame(
        rows, "node int, depth int, rule string, officers long, severe_share double, prediction boolean, is_leaf boolean"
    )


# ----------------------------------------------------------------------------- whole job and scoring


def model_training_job(
    spark: SparkSession, source_dir: str, window: StudyWindow = W, family: str = "decision_tree"
) -> DataFrame:
    """Split, prepare, grid-search one family, evaluate the choice on test, sweep cutoffs, report importances.

    Writes the candidate table, the sweep and the importances under ``<store>/reports``;
    returns one summary row of the chosen candidate's test metrics.
    """
    m, results, model = run_grid_search(spark, source_dir, family, window)
    tag = (source_tag(source_dir), window.label, family)
    scored = mdl.score(model, m.test).select(
        "UID", (F.col(mdl.LABEL) == 1.0).alias("label"), "probability", "prediction"
    )
    scored = write_and_read(spark, scored, "reports", "test_scores", *tag)
    write_table(spark, ev.threshold_sweep(scored), "reports", "threshold_sweep", *tag)
    if hasattr(model, "featureImportances"):
        values = model.featureImportances.toArray().tolist()
    elif hasattr(model, "coefficients"):
        values = [abs(v) for v in model.coefficients.toArray().tolist()]
    else:
        values = [0.0] * len(m.feature_names)
    write_table(spark, _ranked(spark, m.feature_names, values, "importance"), "reports", "importances", *tag)
    report = ev.class_report(scored)
    ap = ev.average_precision(ev.pr_curve(scored)).first()[0]
    choice = mdl.chosen(results)
    return report.select(
        F.lit(family).alias("family"), F.lit(choice.params_text()).alias("params"), "*",
        F.lit(ap).alias("average_precision"),
    )


SCORE_WINDOW = StudyWindow(2013, 2015, 2016, 2016)


def _scoring_model(spark: SparkSession, source_dir: str, model_window: StudyWindow) -> tuple[mdl.ForestModel, PrepParams]:
    """The saved fixed forest with its preparation; fitted and saved first if there is none.

    Models saved without their most frequent categories cannot explain a score and are fitted anew.
    """
    path = saved_model(spark, "forest_fixed", source_dir, model_window)
    params = PrepParams.load(spark, path + "/params") if path else None
    if params is None or params.categorical and not params.commonest:
        m, forest = _fixed_forest(spark, source_dir, model_window, save=False)
        path, params = save_model(spark, forest, m.params, "forest_fixed", source_dir, model_window), m.params
    return mdl.ForestModel.load(path + "/model"), params


def score_officers(
    spark: SparkSession,
    source_dir: str,
    window: StudyWindow = SCORE_WINDOW,
    model_window: StudyWindow = W,
) -> DataFrame:
    """Score a later window's population with the saved fixed forest and its saved preparation.

    The model is trained (and saved) first if no saved model exists for these sources.
    Writes the scores table with the model version it used.
    """
    model, params = _scoring_model(spark, source_dir, model_window)
    version = hashlib.md5((model.uid + params.to_json()).encode()).hexdigest()[:12]
    ff = build_features(Sources(spark, source_dir), window)
    prepared = apply_prep(ff.df, params, keep=("UID",))
    scored = mdl.score(model, assemble(prepared, params), keep=("UID",))
    out = scored.select("UID", "probability", "prediction")
    stored = write_and_read(
        spark, out.withColumn("model_version", F.lit(version)), "scores", source_tag(source_dir), window.label
    )
    return stored.select("UID", "probability", "prediction")


def score_reasons(
    spark: SparkSession,
    source_dir: str,
    window: StudyWindow = SCORE_WINDOW,
    model_window: StudyWindow = W,
) -> DataFrame:
    """How much each feature raises or lowers the score of every officer whom :func:`score_officers` flags.

    ``effect`` is the officer's probability minus the one that the same model gives when only this feature has its
    typical value: the median of the training officers, or their most frequent category. It is 0 where a value is
    missing or typical. ``value`` is the officer's own value; null if missing and for categories.
    """
    model, params = _scoring_model(spark, source_dir, model_window)
    names = [*params.continuous, *params.categorical]
    own = [F.col(f"`{c}`").cast("double") for c in params.continuous] + [F.lit(None).cast("double")] * len(params.categorical)
    df = build_features(Sources(spark, source_dir), window).df
    prepared = apply_prep(df, params, keep=("UID", F.array(*own).alias("own")))
    scored = mdl.score(model, assemble(prepared, params), keep=("UID", "own", mdl.FEATURES))
    flagged = write_and_read(spark, scored.where("prediction"), "flagged", source_tag(source_dir), window.label)

    # an officer of whom nothing is known but the most frequent categories has typical inputs only
    unknown = [F.lit(None).cast("double").alias(c) for c in params.continuous]
    unknown += [F.lit(params.commonest[c]).alias(c) for c in params.categorical]
    typical = apply_prep(spark.range(1).select(*unknown), params).first()
    feature_of = list(range(len(params.continuous)))  # by model input
    feature_of += [len(params.continuous) + k for k, c in enumerate(params.categorical) for _ in params.categories[c]]
    inputs = F.array(*[F.struct(F.lit(k).alias("feature"), F.lit(v).alias("typical")) for k, v in zip(feature_of, typical, strict=True)])

    each = flagged.select("UID", "own", F.col("probability").alias("score"), mdl.FEATURES, F.posexplode(F.array(*map(F.lit, names))).alias("k", "feature"))
    changed = F.zip_with(vector_to_array(mdl.FEATURES), inputs, lambda v, i: F.when(i["feature"] == F.col("k"), i["typical"]).otherwise(v))
    what_if = mdl.score(
        model,
        each.withColumn(mdl.FEATURES, array_to_vector(changed)),
        keep=("UID", "feature", F.get("own", F.col("k")).alias("value"), "score"),
    )
    effects = what_if.select("UID", "feature", "value", F.col("score").alias("probability"), (F.col("score") - F.col("probability")).alias("effect"))
    largest_first = Window.partitionBy("UID").orderBy(F.desc("effect"), "feature")
    return effects.withColumn("rank", F.row_number().over(largest_first))


# ----------------------------------------------------------------------------- SQL statements of the preparation jobs

_POP_SQL = f"""
SELECT p.UID, p.birth_year, p.race,
       CAST(epoch({{start}}) AS DOUBLE) AS start_date_timestamp, {in_test_sql('p.UID')} AS in_test
FROM officer_profiles p JOIN ({{population}}) a ON a.UID = p.UID
"""


def _pop_sql() -> str:
    from riskframe.plans import sql_parts as q

    return _POP_SQL.format(start=q.valid_date("p.start_date"), population=q.population(2012, 2015, 2015))


TRAIN_TEST_SPLIT_SQL = f"SELECT UID, in_test FROM ({_pop_sql()})"

IMPUTE_MEDIAN_SQL = f"""
WITH pop AS ({_pop_sql()}),
med AS (SELECT median(birth_year) AS mb, median(start_date_timestamp) AS ms FROM pop WHERE NOT in_test)
SELECT UID, in_test, coalesce(birth_year, mb) AS birth_year, coalesce(start_date_timestamp, ms) AS start_date_timestamp
FROM pop, med
"""

NORMALIZE_FEATURES_SQL = f"""
WITH f AS ({IMPUTE_MEDIAN_SQL}),
s AS (SELECT avg(birth_year) AS ab, stddev_pop(birth_year) AS sb,
             avg(start_date_timestamp) AS a_s, stddev_pop(start_date_timestamp) AS ss FROM f WHERE NOT in_test)
SELECT UID, in_test,
       (birth_year - ab) / (CASE WHEN coalesce(sb, 0) = 0 THEN 1 ELSE sb END) AS birth_year_norm,
       (start_date_timestamp - a_s) / (CASE WHEN coalesce(ss, 0) = 0 THEN 1 ELSE ss END) AS start_date_timestamp_norm
FROM f, s
"""

ONE_HOT_ENCODE_SQL = f"""
WITH pop AS ({_pop_sql()}),
cats AS (SELECT DISTINCT coalesce(race, 'None') AS cat FROM pop WHERE NOT in_test)
SELECT UID, in_test, 'x0_' || cat AS feature, CASE WHEN coalesce(race, 'None') = cat THEN 1.0 ELSE 0.0 END AS value
FROM pop, cats
"""

"""Classifier families, their grids and label-balanced k-fold cross-validation with Spark ML.

Each candidate of a grid is fitted on k-1 folds and scored on the held-out fold; the
fits run concurrently from a small driver thread pool (each fit is itself a distributed
Spark ML job), and each held-out fold is scored with one aggregation. Logistic regressions of all
candidates and folds are fitted together, in the same passes over the matrix. Trees and forests are grown once for each
criterion and fold, as large as the grid asks for; all smaller candidates are read off them. Forests of thousands of trees
are grown in shared passes over the matrix. The chosen
candidate has the highest mean recall (first in grid order on ties) and is refit on all
training officers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.evaluation import positive_probability
from riskframe.operators.forest_growth import grow_forest, node_table, row_blocks
from riskframe.operators.logistic import Regression, confusion_by_regression
from riskframe.operators.tree_votes import Forest, Limits, confusion_by_limits, forest_of
from riskframe.session import remove_made, replace_made, store_path

LABEL = "label"
FEATURES = "features"
WEIGHT = "weight"
FOLD = "fold"
TREE_SEED = 3
FOREST_SEED = 4
#: Levels up to which a forest is shallow.
SHALLOW = 5
#: Iterations of a logistic regression at most.
MOST_STEPS = 1000


@dataclass(frozen=True)
class Candidate:
    family: str
    params: tuple[tuple[str, object], ...]

    def get(self, name: str):
        return dict(self.params)[name]

    @property
    def least_split(self) -> int:
        """The least rows that a node needs to be split."""
        return dict(self.params).get("min_samples_split", 2)

    @property
    def penalty(self) -> float:
        """What a logistic candidate's summed loss is charged for its coefficients."""
        return 0.0 if self.get("penalty") == "none" else 1.0 / self.get("C")

    @property
    def limits(self) -> Limits:
        return Limits(self.get("max_depth"), self.least_split, dict(self.params).get("trees", 1))

    def params_text(self) -> str:
        return ", ".join(f"{k}={v}" for k, v in self.params)


def logistic_grid(penalties=("l2", "none"), cs=(0.01, 0.1, 1, 10, 100)) -> list[Candidate]:
    return [Candidate("logistic", (("penalty", p), ("C", float(c)))) for p, c in product(penalties, cs)]


def naive_bayes_grid() -> list[Candidate]:
    return [Candidate("naive_bayes", (("priors", "train"),))]


def tree_grid(criteria=("gini", "entropy"), depths=(3, 7, 9, 13), splits=(2, 5, 10)) -> list[Candidate]:
    return [
        Candidate("decision_tree", (("criterion", c), ("max_depth", d), ("min_samples_split", s)))
        for c, d, s in product(criteria, depths, splits)
    ]


def forest_grid(
    criteria=("gini", "entropy"), depths=(3, 5, 7, 9), splits=(2, 5, 7), trees=(100, 1000, 5000)
) -> list[Candidate]:
    return [
        Candidate("forest", (("criterion", c), ("max_depth", d), ("min_samples_split", s), ("trees", t)))
        for c, d, s, t in product(criteria, depths, splits, trees)
    ]


FULL_GRIDS = {
    "logistic": logistic_grid,
    "naive_bayes": naive_bayes_grid,
    "decision_tree": tree_grid,
    "forest": forest_grid,
}

# The published best forest.
BEST_FOREST = Candidate("forest", (("criterion", "gini"), ("max_depth", 5), ("min_samples_split", 7), ("trees", 100)))


class ForestModel(RandomForestClassificationModel):
    """A forest whose single trees become Python objects only when asked for.

    PySpark reads every attribute of a new model that is no property, among them ``trees``, which costs about
    10 ms for each tree.
    """

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return [DecisionTreeClassificationModel(tree) for tree in self._call_java("trees")]

    @classmethod
    def load(cls, path: str) -> ForestModel:
        return cls(SparkSession.active()._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel.load(path))


class ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


def with_split_minimum(model, least: int):
    """A fitted tree or forest in which every node of fewer than ``least`` rows is a leaf.

    Spark ML bounds the rows of a node's children, not those of the node itself. Splits are chosen from the
    top, so a tree grown without a minimum and cut afterwards is the tree that a minimum would have given.
    The cut is made in the node table of the saved model; rows below a new leaf stay there unused.
    """
    if least <= 2:  # every node that was split has two rows or more
        return model
    node = F.col("nodeData")
    leaf = {
        "gain": F.lit(-1.0),
        "leftChild": F.lit(-1),
        "rightChild": F.lit(-1),
        "split": F.struct(
            F.lit(-1).alias("featureIndex"),
            F.array().cast("array<double>").alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ),
    }
    for name, value in leaf.items():
        node = node.withField(name, F.when(F.col("nodeData.rawCount") < least, value).otherwise(F.col(f"nodeData.{name}")))

    def cut(saved: DataFrame) -> DataFrame:
        if "nodeData" in saved.columns:
            return saved.withColumn("nodeData", node)
        return saved.select(F.struct("*").alias("nodeData")).select(node.alias("nodeData")).select("nodeData.*")

    return _with_nodes(model, cut)


def _with_nodes(model, change: Callable[[DataFrame], DataFrame]):
    """A fitted tree or forest with another node table, made from its own."""
    spark = SparkSession.active()
    path = store_path(spark, "models", "grown", uuid.uuid4().hex)
    model.write().save(path)
    change(spark.read.parquet(f"{path}/data")).write.parquet(f"{path}/changed")
    replace_made(spark, f"{path}/data", f"{path}/changed")
    changed = type(model).load(path)
    remove_made(spark, path)
    return changed


def _memory_mb(text: str) -> int:
    """Megabytes of a Spark memory setting such as ``4g`` or ``512m``."""
    text = text.strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if text and text[-1] == "b":
        text = text[:-1]
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def tree_memory_mb(spark: SparkSession) -> int:
    """Node-statistics buffer per task for tree training (Spark ML's ``maxMemoryInMB``).

    Large forests are trained level by level over groups of nodes whose statistics fit this
    buffer; a bigger buffer means fewer passes over the data. It is a quarter of a task's
    share of executor memory (driver memory in local mode), kept within 256..1024 MB.
    """
    conf = spark.sparkContext.getConf()
    local = spark.sparkContext.master.startswith("local")
    memory = conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g")
    cores = spark.sparkContext.defaultParallelism if local else int(conf.get("spark.executor.cores", "1"))
    share = _memory_mb(memory) // max(1, cores)
    return int(min(1024, max(256, share // 4)))


def make_estimator(c: Candidate, n_train: int, memory_mb: int = 256):
    """The Spark ML estimator of a candidate; ``n_train`` scales the logistic penalty.

    Trees cache each row's node id between levels instead of shipping the growing trees
    to every task at every level (much faster for large forests; the id cache is
    checkpointed to ``spark.checkpoint.dir`` when one is set). In shallow forests a row finds its
    node as fast from the root, and ids would take more memory than the features.

    Logistic: the C-form objective C * sum(loss) + |w|^2 / 2 equals, divided by C * n, Spark's
    mean(loss) + regParam / 2 * |w|^2 with regParam = 1 / (C * n); features are already
    scaled, so Spark's internal standardisation is off.
    """
    if c.family == "logistic":
        return LogisticRegression(
            featuresCol=FEATURES, labelCol=LABEL, maxIter=MOST_STEPS, regParam=c.penalty / max(n_train, 1), elasticNetParam=0.0,
            standardization=False, tol=1e-8, family="binomial",
        )
    if c.family == "naive_bayes":
        return NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, modelType="gaussian")
    if c.family == "decision_tree":
        return DecisionTreeClassifier(
            featuresCol=FEATURES, labelCol=LABEL, impurity=c.get("criterion"), maxDepth=c.get("max_depth"),
            seed=TREE_SEED, cacheNodeIds=True, maxMemoryInMB=memory_mb,
        )
    if c.family == "forest":
        return ForestClassifier(
            featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, impurity=c.get("criterion"),
            maxDepth=c.get("max_depth"), numTrees=c.get("trees"), featureSubsetStrategy="sqrt", seed=FOREST_SEED,
            cacheNodeIds=c.get("max_depth") > SHALLOW, maxMemoryInMB=memory_mb,
        )
    raise ValueError(f"unknown family {c.family}")


def with_balanced_weight(df: DataFrame, n_pos: int, n_neg: int) -> DataFrame:
    """Class weights inversely proportional to class frequency: n / (2 * n_class)."""
    n = n_pos + n_neg
    w_pos = n / (2.0 * n_pos) if n_pos else 1.0
    w_neg = n / (2.0 * n_neg) if n_neg else 1.0
    return df.withColumn(WEIGHT, F.when(F.col(LABEL) == 1.0, F.lit(w_pos)).otherwise(F.lit(w_neg)))


def label_counts(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(LABEL) == 1.0).alias("p"), F.count_if(F.col(LABEL) == 0.0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def grow(c: Candidate, train: DataFrame):
    """Fit a candidate, trees without its split minimum."""
    n_pos, n_neg = label_counts(train)
    data = with_balanced_weight(train, n_pos, n_neg) if c.family == "forest" else train
    model = make_estimator(c, n_pos + n_neg, tree_memory_mb(train.sparkSession)).fit(data)
    # A fitted forest keeps a training summary that refers to the session; its copy keeps the
    # trees but not the summary, so scoring tasks do not have to serialize it.
    return model.copy() if c.family == "forest" else model


def fit(c: Candidate, train: DataFrame):
    if c.family == "forest" and c.get("trees") > GROWN:
        return _fit_large_forest(c, train)
    return with_split_minimum(grow(c, train), c.least_split)


def _fit_large_forest(c: Candidate, train: DataFrame) -> ForestModel:
    """Fit a forest of thousands of trees as the grid search grows it.

    The trees are grown from all rows. For a model that holds them, Spark ML makes one of bare roots, for which a row of each
    class is enough; its nodes are then replaced by the grown ones.
    """
    blocks = row_blocks(train, "UID", LABEL, FEATURES)
    forest = grow_forest(blocks, c.get("criterion"), c.get("trees"), c.get("max_depth"), FOREST_SEED)
    blocks.table.unpersist()
    nodes = node_table(forest, c.get("max_depth"), c.least_split, blocks.class_weights, c.get("criterion"))
    each_class = train.where(F.col(LABEL) == 0.0).limit(1).union(train.where(F.col(LABEL) == 1.0).limit(1))
    roots = grow(Candidate(c.family, tuple((dict(c.params) | {"max_depth": 0}).items())), each_class)

    def grown(saved: DataFrame) -> DataFrame:
        inner = F.col("feature") >= 0
        split = F.struct(
            F.col("feature").alias("featureIndex"),
            F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        )
        node = F.struct(
            "id", "prediction", "impurity", F.array("negative", "positive").alias("impurityStats"), F.col("rows").alias("rawCount"),
            "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"),
        )
        table = train.sparkSession.createDataFrame(nodes).select(F.col("tree").alias("treeID"), node.alias("nodeData"))
        return table.select(*(F.col(f.name).cast(f.dataType) for f in saved.schema))

    return _with_nodes(roots.copy({roots.maxDepth: c.get("max_depth")}), grown)


def score(model, rows: DataFrame, keep: Sequence[str] = ("UID", LABEL)) -> DataFrame:
    """Rows with ``probability`` of the positive class and ``prediction = probability > 0.5``."""
    out = model.transform(rows).select(*keep, positive_probability("probability").alias("probability"))
    return out.withColumn("prediction", F.col("probability") > F.lit(0.5))


def rates(tp: int, fp: int, fn: int, tn: int) -> tuple[float, float, float]:
    """(recall, precision, balanced accuracy) of the positive class; precision 0 with no prediction."""
    recall = tp / (tp + fn) if tp + fn else 0.0
    precision = tp / (tp + fp) if tp + fp else 0.0
    specificity = tn / (tn + fp) if tn + fp else 0.0
    return recall, precision, (recall + specificity) / 2


def fold_metrics(scored: DataFrame) -> tuple[float, float, float]:
    y = F.col(LABEL) == 1.0
    p = F.col("prediction")
    r = scored.agg(F.count_if(y & p), F.count_if(~y & p), F.count_if(y & ~p), F.count_if(~y & ~p)).first()
    return rates(*r)


#: Trees that are grown in one fit of Spark ML. Forests are put together from several, each with a seed of its own.
GROWN = 500


def _fits(sizes: Iterable[int]) -> list[int]:
    """How many trees to grow in each fit, so that every forest of ``sizes`` is made of the first fits."""
    fits: list[int] = []
    for size in sorted(set(sizes)):
        while sum(fits) < size:
            fits.append(min(GROWN, size - sum(fits)))
    return fits


def saved_nodes(model) -> DataFrame:
    """The node table of a fitted tree or forest, as :func:`forest_of` takes it."""
    spark = SparkSession.active()
    path = store_path(spark, "models", "grown", uuid.uuid4().hex)
    model.write().save(path)
    saved = spark.read.parquet(f"{path}/data")
    if "nodeData" not in saved.columns:
        saved = saved.select(F.lit(0).alias("treeID"), F.struct("*").alias("nodeData"))
    stats = F.col("nodeData.impurityStats")
    nodes = saved.select(
        F.col("treeID").alias("tree"),
        "nodeData.id",
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.coalesce(F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("threshold"),
        F.col("nodeData.rawCount").alias("rows"),
        (F.coalesce(F.get(stats, F.lit(1)), F.lit(0.0)) / F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)).alias("vote"),
        "nodeData.prediction",
    ).toPandas()
    remove_made(spark, path)
    return nodes


def fixed_layout(rows: DataFrame) -> DataFrame:
    """Rows in a fixed layout, as a forest draws its samples by partition and row."""
    return rows.repartition(8, "UID").sortWithinPartitions("UID")


def _grown_metrics(train: DataFrame, candidates: Sequence[Candidate], k: int, pool: ThreadPoolExecutor) -> list[list[tuple]]:
    """Metrics of each fold for each of the trees or forests in ``candidates``.

    For each criterion and fold, trees are grown to the greatest depth and number of the grid. Every
    candidate is a part of them.
    """
    memory = tree_memory_mb(train.sparkSession)
    fits = _fits(c.limits.trees for c in candidates)
    deepest = max(c.limits.depth for c in candidates)
    folds = [fixed_layout(with_balanced_weight(rows, *label_counts(rows))).cache() for rows in (train.where(F.col(FOLD) != f) for f in range(k))]

    def grow_some(task: tuple[str, int, int]):
        criterion, fold, number = task
        largest = Candidate(candidates[0].family, (("criterion", criterion), ("max_depth", deepest), ("trees", fits[number])))
        estimator = make_estimator(largest, 0, memory)
        return saved_nodes(estimator.setSeed(estimator.getSeed() + number).fit(folds[fold]))

    criteria = list(dict.fromkeys(c.get("criterion") for c in candidates))
    found: list[list[tuple]] = [[] for _ in candidates]
    for criterion in criteria:
        tasks = [(criterion, fold, number) for fold in range(k) for number in range(len(fits))]
        grown = list(pool.map(grow_some, tasks))
        members = [i for i, c in enumerate(candidates) if c.get("criterion") == criterion]
        for fold in range(k):
            parts = grown[fold * len(fits) : (fold + 1) * len(fits)]
            trees = pd.concat([part.assign(tree=part["tree"] + sum(fits[:n])) for n, part in enumerate(parts)])
            forest: Forest = forest_of(trees)
            counts = confusion_by_limits(forest, train.where(F.col(FOLD) == fold), [candidates[i].limits for i in members], LABEL, FEATURES)
            for number, i in enumerate(members):
                found[i].append(rates(*counts[number]))
    for rows in folds:
        rows.unpersist()
    return found


def _large_forest_metrics(train: DataFrame, candidates: Sequence[Candidate], k: int, pool: ThreadPoolExecutor) -> list[list[tuple]]:
    """As :func:`_grown_metrics`, with all trees of a forest grown together, level by level."""
    trees, deepest = (max(getattr(c.limits, name) for c in candidates) for name in ("trees", "depth"))
    members: dict[str, list[int]] = {}
    for i, c in enumerate(candidates):
        members.setdefault(c.get("criterion"), []).append(i)
    found: list[list[tuple]] = [[] for _ in candidates]
    folds = list(pool.map(lambda fold: row_blocks(train.where(F.col(FOLD) != fold), "UID", LABEL, FEATURES), range(k)))

    def count(task: tuple[int, str]) -> dict[int, tuple]:
        fold, criterion = task
        forest = grow_forest(folds[fold], criterion, trees, deepest, FOREST_SEED)
        held_out = train.where(F.col(FOLD) == fold).repartition(train.sparkSession.sparkContext.defaultParallelism, "UID")
        return confusion_by_limits(forest, held_out, [candidates[i].limits for i in members[criterion]], LABEL, FEATURES)

    tasks = list(product(range(k), members))
    with ThreadPoolExecutor(max_workers=2) as two:  # the cluster grows one forest while Spark's driver puts together another
        for (_, criterion), counts in zip(tasks, two.map(count, tasks), strict=True):
            for number, i in enumerate(members[criterion]):
                found[i].append(rates(*counts[number]))
    for blocks in folds:
        blocks.table.unpersist()
    return found


def _logistic_metrics(train: DataFrame, candidates: Sequence[Candidate], k: int) -> list[list[tuple]]:
    """Metrics of each fold for each logistic candidate. Without a penalty, the strength means nothing."""
    different = [Regression(fold, penalty) for penalty in dict.fromkeys(c.penalty for c in candidates) for fold in range(k)]
    counts = dict(zip(different, confusion_by_regression(train, different, LABEL, FEATURES, FOLD, MOST_STEPS), strict=True))
    return [[rates(*counts[Regression(fold, c.penalty)]) for fold in range(k)] for c in candidates]


@dataclass
class CvResult:
    candidate: Candidate
    mean_recall: float
    mean_precision: float
    mean_balanced_accuracy: float
    chosen: bool = False


def cross_validate(
    train: DataFrame, candidates: Sequence[Candidate], k: int = 5, parallelism: int | None = None
) -> list[CvResult]:
    """Mean fold metrics of every candidate of one family; ``train`` carries ``fold``, ``label`` and ``features``.

    The matrix has one row per officer, so a single fit uses few tasks; fits are submitted concurrently to fill
    the cluster. By default as many fits run at once as the cluster has task slots, up to 64.
    """
    if parallelism is None:
        parallelism = min(64, train.sparkSession.sparkContext.defaultParallelism)

    def run(task: tuple[Candidate, int]) -> tuple:
        candidate, fold = task
        model = fit(candidate, train.where(F.col(FOLD) != fold))
        return fold_metrics(score(model, train.where(F.col(FOLD) == fold), keep=(LABEL,)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        if max(dict(c.params).get("trees", 1) for c in candidates) > GROWN:
            by_fold = _large_forest_metrics(train, candidates, k, pool)
        elif candidates[0].family in ("decision_tree", "forest"):
            by_fold = _grown_metrics(train, candidates, k, pool)
        elif candidates[0].family == "logistic":
            by_fold = _logistic_metrics(train, candidates, k)
        else:
            metrics = list(pool.map(run, product(candidates, range(k))))
            by_fold = [metrics[i * k : (i + 1) * k] for i in range(len(candidates))]
    results = [CvResult(c, *(sum(m) / k for m in zip(*folds, strict=True))) for c, folds in zip(candidates, by_fold, strict=True)]
    best = max(range(len(results)), key=lambda i: (results[i].mean_recall, -i))
    results[best].chosen = True
    return results


def chosen(results: Iterable[CvResult]) -> Candidate:
    return next(r.candidate for r in results if r.chosen)

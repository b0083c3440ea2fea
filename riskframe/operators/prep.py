"""Model preparation: split by officer, train-only median fill, scaling and indicator encoding.

Fitted parameters (medians, means, deviations, categories) are a handful of numbers per
feature; they are computed by one aggregation each on the training rows and kept as a
small JSON document next to the model, so scoring a later window reuses them unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.summary import long_values, quantiles

TEST_PERCENT = 20
SPLIT_SEED = 30
MISSING_CATEGORY = "None"


def in_test(uid: Column | str = "UID", seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    """The officer's side of the train/test split, from a hash of its UID only.

    The same officer lands on the same side in every run and every window, whatever its
    features or label; about ``test_percent`` percent of officers are test officers.
    """
    uid = F.col(uid) if isinstance(uid, str) else uid
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), uid.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return bucket < F.lit(test_percent)


def in_test_sql(uid: str = "UID", seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> str:
    return (
        f"(CAST(('0x' || substr(md5(concat('{seed}', ':', CAST({uid} AS VARCHAR))), 1, 8)) AS BIGINT) % 100 "
        f"< {test_percent})"
    )


@dataclass
class PrepParams:
    """Parameters learned on training officers."""

    continuous: list[str]
    categorical: list[str]
    scale: bool
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)
    #: The most frequent value of each categorical column, the first one in order on ties.
    commonest: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> PrepParams:
        return PrepParams(**json.loads(text))

    def continuous_names(self) -> list[str]:
        return [f"{c}_norm" if self.scale else c for c in self.continuous]

    def indicator_names(self) -> list[str]:
        names = []
        for i, cat in enumerate(self.categorical):
            names += [f"x{i}_{v}" for v in self.categories[cat]]
        return names

    def feature_names(self) -> list[str]:
        return self.continuous_names() + self.indicator_names()

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "params string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> PrepParams:
        return PrepParams.from_json(spark.read.json(path).first()["params"])


def _num(c: str) -> Column:
    return F.col(f"`{c}`").cast("double")


def fit_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over non-null training values (mean of the middle two when even)."""
    if not columns:
        return {}
    medians = quantiles(long_values(train, columns), {"median": 0.5}).collect()
    return dict.fromkeys(columns) | {row.feature: row.median for row in medians}


def filled(c: str, medians: dict[str, float | None]) -> Column:
    m = medians.get(c)
    return _num(c) if m is None else F.coalesce(_num(c), F.lit(float(m)))


def fit_scaling(train: DataFrame, columns: Sequence[str], medians: dict[str, float | None]):
    """Mean and population standard deviation of each median-filled column; deviation 0 -> 1."""
    if not columns:
        return {}, {}
    aggs = []
    for i, c in enumerate(columns):
        v = filled(c, medians)
        aggs += [F.avg(v).alias(f"a{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    means = {c: row[f"a{i}"] for i, c in enumerate(columns)}
    stds = {}
    for i, c in enumerate(columns):
        s = row[f"s{i}"]
        stds[c] = 1.0 if s is None or s == 0 else float(s)
    return means, stds


def category_of(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY))


def fit_categories(train: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, int]]:
    """Sorted distinct values (null as 'None') of each categorical column among training rows, with their counts."""
    out = {}
    for c in columns:
        out[c] = dict(sorted(tuple(r) for r in train.groupBy(category_of(c).alias("v")).count().collect()))
    return out


def fit_prep(
    train: DataFrame, continuous: Sequence[str], categorical: Sequence[str] = ("race",), scale: bool = True
) -> PrepParams:
    medians = fit_medians(train, continuous)
    means, stds = fit_scaling(train, continuous, medians) if scale else ({}, {})
    categories = fit_categories(train, categorical)
    return PrepParams(
        continuous=list(continuous),
        categorical=list(categorical),
        scale=scale,
        medians=medians,
        means=means,
        stds=stds,
        categories={c: list(counts) for c, counts in categories.items()},
        commonest={c: max(counts, key=counts.get) for c, counts in categories.items() if counts},
    )


def prepared_columns(params: PrepParams) -> list[Column]:
    """Expressions of the prepared features, in model-input order."""
    cols = []
    for c, name in zip(params.continuous, params.continuous_names()):
        v = filled(c, params.medians)
        if params.scale:
            m = params.means.get(c)
            v = (v - F.lit(m if m is not None else 0.0)) / F.lit(params.stds.get(c, 1.0))
        cols.append(v.alias(name))
    for i, c in enumerate(params.categorical):
        for value in params.categories[c]:
            cols.append((category_of(c) == F.lit(value)).cast("double").alias(f"x{i}_{value}"))
    return cols


def apply_prep(df: DataFrame, params: PrepParams, keep: Sequence[str] = ()) -> DataFrame:
    """Prepared feature columns of every row (train and test alike), plus the columns in ``keep``."""
    return df.select(*keep, *prepared_columns(params))


def assemble(df: DataFrame, params: PrepParams, output: str = "features") -> DataFrame:
    """Add the ML vector column over the prepared features (a JVM transformer, no Python per row)."""
    names = params.feature_names()
    renamed = df
    safe = [f"f{i}" for i in range(len(names))]
    for n, s in zip(names, safe):
        renamed = renamed.withColumnRenamed(n, s)
    out = VectorAssembler(inputCols=safe, outputCol=output, handleInvalid="error").transform(renamed)
    for n, s in zip(names, safe):
        out = out.withColumnRenamed(s, n)
    return out

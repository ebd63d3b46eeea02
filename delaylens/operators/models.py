"""The three delay classifiers, their scoring, cross-validation and comparison, and a model of days late.

Input is a modelling table with the 19 feature columns (see ``features.FEATURES``), a
``label`` and the split columns ``is_test`` and ``fold``. Tree models see raw features;
logistic regression sees features standardised with the training rows' statistics.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.boosting import fit_bins, fit_boosted_trees
from delaylens.operators.evaluation import roc_auc
from delaylens.operators.features import FEATURES
from delaylens.operators.forests import Forest, binned_rows, grow_forest, joined
from delaylens.operators.linear import fit_logistic
from delaylens.operators.sampling import class_weights

MODEL_NAMES = ["random_forest", "gradient_boosting", "logistic_regression"]
TREE_MODELS = {"random_forest", "gradient_boosting"}
DAYS_LATE = "days_late"


@dataclass
class ModelSettings:
    """Hyper-parameters of the three classifiers and of the model of days late."""

    seed: int = 42
    forest_trees: int = 200
    forest_depth: int = 8
    forest_candidates: int = 4
    # A forest is grown in parts of about this many trees, so many parts at once. A task holds the counts of all nodes
    # of a level of its part.
    trees_per_part: int = 25
    parallel_parts: int = 2
    boosting_rounds: int = 150
    boosting_depth: int = 4
    boosting_rate: float = 0.1
    logistic_max_iter: int = 500
    logistic_c: float = 1.0
    logistic_tol: float = 1e-10
    days_late_trees: int = 60
    days_late_depth: int = 7
    folds: int = 5
    parallel_fits: int = 8
    # ``training_rows`` returns at most about this many rows, picked by their content hash. All models here use all rows.
    most_rows: int = 50_000_000
    # Training rows per task of a fit. The number of tasks depends on the rows alone, so scores are the same on
    # any number of cores. Fits of small tables are bound by job scheduling and finish sooner in few tasks.
    rows_per_task: int = 40_000
    # Every task shuffles the counts of all tree nodes, however few rows it has, so larger tables get larger
    # tasks before they get more than this many.
    most_small_tasks: int = 48
    rows_per_large_task: int = 1_000_000


def assemble(df: DataFrame, scaler: dict | None = None) -> DataFrame:
    """Add ``raw`` (the ``features`` array as a vector) and, given scaler statistics
    ``{feature: (mean, scale)}``, ``std`` (the standardised vector)."""
    out = df.withColumn("raw", array_to_vector(F.col("features")))
    if scaler is not None:
        means = F.array(*[F.lit(float(scaler[f][0])) for f in FEATURES])
        scales = F.array(*[F.lit(float(scaler[f][1])) for f in FEATURES])
        z = F.transform(F.col("features"), lambda x, i: (x - means[i]) / scales[i])
        out = out.withColumn("std", array_to_vector(z))
    return out


def with_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Training rows with the balanced class weight of their label (one weight row per
    class, so the weights are broadcast)."""
    w = class_weights(train, label).select(label, "weight")
    return train.join(F.broadcast(w), label)


def fit_tasks(rows: int, settings: ModelSettings) -> int:
    """Tasks for a fit of so many rows."""
    small, large = (math.ceil(rows / n) for n in (settings.rows_per_task, settings.rows_per_large_task))
    return max(1, large, min(small, settings.most_small_tasks))


def training_rows(train: DataFrame, settings: ModelSettings) -> DataFrame:
    """``train``, or a sample of about ``settings.most_rows`` of it, spread by content hash and sorted inside
    partitions, for learners that hold all rows: they see the same rows in the same order on every run and every cluster."""
    rows = train.count()
    if rows > settings.most_rows:
        slot = F.pmod(F.xxhash64("_h1", "_h2"), F.lit(1 << 30))
        train = train.where(slot < int(settings.most_rows / rows * (1 << 30)))
    return train.repartition(fit_tasks(min(rows, settings.most_rows), settings), "_h1").sortWithinPartitions("_h1", "_h2")


def fit_forests(
    rows: DataFrame, tasks: int, trees: int, depth: int, candidates: int, weights: tuple[float, float], parts: list[str],
    settings: ModelSettings,
) -> list[Forest]:
    """Forests with ``trees`` trees together, on all ``rows`` (``features``, ``label`` and the random ``key``).

    There is one for each of ``parts``, the columns to which they add their means. They differ in their seeds."""
    s = settings
    bins = fit_bins(rows, len(FEATURES))
    blocks = binned_rows(rows, bins, tasks).persist(StorageLevel.MEMORY_AND_DISK)

    def part(k: int) -> Forest:
        of_part = trees // len(parts) + (k < trees % len(parts))
        return grow_forest(blocks, bins, of_part, depth, candidates, s.seed + k, weights, parts[k])

    try:
        with ThreadPoolExecutor(max_workers=s.parallel_parts) as pool:
            return list(pool.map(part, range(len(parts))))
    finally:
        blocks.unpersist()


def fit(name: str, train: DataFrame, settings: ModelSettings):
    """Fit one classifier on ``train`` (assembled, with ``label``), or the model of its ``delay_days``."""
    s = settings
    if name == DAYS_LATE:
        # A forest's prediction is a mean of training rows: never below 0, and right on average.
        rows = train.where("delay_days is not null").select("features", F.col("delay_days").alias("label"), F.col("_h1").alias("key"))
        third = math.ceil(len(FEATURES) / 3)
        return fit_forests(
            rows, fit_tasks(rows.count(), s), s.days_late_trees, s.days_late_depth, third, (1.0, 1.0), ["expected_delay_days"], s
        )[0]
    classes = class_weights(train).collect()
    weights, tasks = {r.label: r.weight for r in classes}, fit_tasks(sum(r.rows for r in classes), s)
    if name == "random_forest":
        rows = train.select("features", "label", F.col("_h1").alias("key"))
        both = weights.get(0, 1.0), weights.get(1, 1.0)
        parts = [f"probability_{k}" for k in range(max(1, math.ceil(s.forest_trees / s.trees_per_part)))]
        return PipelineModel(fit_forests(rows, tasks, s.forest_trees, s.forest_depth, s.forest_candidates, both, parts, s))
    if name == "gradient_boosting":
        return fit_boosted_trees(train, len(FEATURES), s.boosting_rounds, s.boosting_depth, s.boosting_rate, tasks)
    if name == "logistic_regression":
        return fit_logistic(train, len(FEATURES), weights, 1.0 / s.logistic_c, s.logistic_max_iter, s.logistic_tol)
    raise ValueError(f"unknown model {name!r}")


def score(model, df: DataFrame) -> DataFrame:
    """``df`` with ``delay_probability`` (probability of class 1) and ``predicted_delay``."""
    if isinstance(model, PipelineModel):
        # Rounding can take a mean of ones above 1.
        out = joined(model.stages, "delay_probability").transform(df).withColumn("delay_probability", F.least("delay_probability", F.lit(1.0)))
    else:
        out = model.transform(df)
    return out.withColumn("predicted_delay", F.when(F.col("delay_probability") > 0.5, 1).otherwise(0))


def cross_validate(train: DataFrame, settings: ModelSettings, names: list[str] = MODEL_NAMES) -> DataFrame:
    """Mean held-out AUC over the folds of ``train`` (column ``fold``) for each model.

    Each (model, fold) fit runs in its own thread so small fits overlap on the cluster;
    all held-out scores are then evaluated in one grouped AUC pass."""
    tasks = [(n, k) for n in names for k in range(settings.folds)]

    def run(task):
        name, k = task
        model = fit(name, train.where(F.col("fold") != k), settings)
        held = score(model, train.where(F.col("fold") == k))
        return held.select(F.lit(name).alias("model"), F.lit(k).alias("fold"), "label", "delay_probability")

    with ThreadPoolExecutor(max_workers=max(1, settings.parallel_fits)) as pool:
        parts = list(pool.map(run, tasks))
    held_out = reduce(DataFrame.unionByName, parts)
    aucs = roc_auc(held_out, label="label", keys=["model", "fold"])
    order = F.array_position(F.array(*[F.lit(n) for n in MODEL_NAMES]), F.col("model"))
    return aucs.groupBy("model").agg(F.avg("auc").alias("cv_auc")).orderBy(order)


def pick_best(metrics: DataFrame, select_by: str = "auc") -> DataFrame:
    """Mark the highest ``select_by`` (holdout ``auc`` or cross-validated ``cv_auc``) as best;
    ties go to the earlier model in ``MODEL_NAMES`` (forest, then boosting)."""
    if select_by not in ("auc", "cv_auc"):
        raise ValueError(f"a model is chosen by auc or cv_auc, not {select_by!r}")
    order = F.array_position(F.array(*[F.lit(n) for n in MODEL_NAMES]), F.col("model"))
    ranked = metrics.withColumn("_pos", order)
    best = ranked.orderBy(F.col(select_by).desc_nulls_last(), "_pos").limit(1).select(F.col("model").alias("_best"))
    return ranked.crossJoin(best).withColumn("is_best", F.col("model") == F.col("_best")).drop("_best").orderBy(
        "_pos"
    ).drop("_pos")


def feature_importance(model, name: str) -> list[tuple[str, float]]:
    """Impurity importances of a tree model, descending, ties in feature order; empty for
    logistic regression."""
    if name not in TREE_MODELS:
        return []
    if isinstance(model, PipelineModel):
        imp = joined(model.stages, "delay_probability").importances
        imp = imp / (imp.sum() or 1.0)
    else:
        imp = model.importances
    pairs = list(zip(FEATURES, imp.tolist()))
    return sorted(pairs, key=lambda p: (-p[1], FEATURES.index(p[0])))


def coefficients(model) -> list[tuple[str, float]]:
    """Logistic regression coefficients by feature name, then the intercept."""
    return list(zip([*FEATURES, "intercept"], model.coefficients, strict=True))

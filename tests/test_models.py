"""The three classifiers: quality floors, determinism and the logistic optimum."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from delaylens.operators import models
from delaylens.plans import model_jobs
from delaylens.plans.modelling import model_run
from delaylens.session import path_exists


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return model_run(spark, small_dir)


def test_holdout_auc_floor(spark, run):
    aucs = {x.model: x.auc for x in run.holdout_auc().collect()}
    assert set(aucs) == set(models.MODEL_NAMES)
    assert all(a >= 0.70 for a in aucs.values()), aucs


def test_scores_are_probabilities_and_count_matches(spark, small_dir, run):
    for job in (model_jobs.random_forest, model_jobs.gradient_boosting):
        df = job(spark, small_dir)
        assert df.count() == run.table().where("is_test").count()
        assert df.where((F.col("delay_probability") < 0) | (F.col("delay_probability") > 1)).count() == 0


def test_forest_refit_is_identical(spark, run):
    table = run.table()
    train, test = table.where(~F.col("is_test")), table.where(F.col("is_test"))
    a = models.score(models.fit("random_forest", train, run.settings), test).select("shipment_id", "delay_probability")
    b = models.score(run.model("random_forest"), test).select("shipment_id", "delay_probability")
    assert a.exceptAll(b).count() == 0


def test_fits_do_not_depend_on_the_input_partitions(spark, run):
    settings = replace(run.settings, forest_trees=5)
    table = run.table()
    train, test = table.where(~F.col("is_test")), table.where(F.col("is_test"))
    one, many = (
        models.score(models.fit("random_forest", rows, settings), test).select("shipment_id", "delay_probability")
        for rows in (train.coalesce(1), train.repartition(13))
    )
    assert one.exceptAll(many).count() == 0


def test_one_model_is_fitted_without_the_others(spark, small_dir):
    fresh = model_run(spark, small_dir, models.ModelSettings(seed=7))
    fresh.model("logistic_regression")
    assert not path_exists(spark, f"{fresh.root}/models/gradient_boosting")


def test_fits_take_a_bounded_sample(spark, run):
    train = run.table().where(~F.col("is_test"))
    bounded = models.training_rows(train, replace(run.settings, most_rows=500, rows_per_task=100))
    assert 400 < bounded.count() < 600
    assert bounded.exceptAll(train).count() == 0


def test_larger_tables_get_larger_tasks_before_they_get_more(spark):
    rows = spark.range(1000).selectExpr("id AS _h1", "id AS _h2")
    tasks = lambda **sizes: models.training_rows(rows, models.ModelSettings(**sizes)).rdd.getNumPartitions()
    assert tasks(rows_per_task=100) == 10
    assert tasks(rows_per_task=10) == 48
    assert tasks(rows_per_task=1, rows_per_large_task=10) == 100


def test_forest_is_fitted_in_small_parts_with_all_its_trees(run):
    trees = [part.getNumTrees for part in run.model("random_forest").stages]
    assert sum(trees) == run.settings.forest_trees
    assert max(trees) <= run.settings.trees_per_part


def test_importances_sum_to_one(spark, small_dir, run):
    imp = model_jobs.feature_importance(spark, small_dir).collect()
    if run.best_name() == "logistic_regression":
        assert imp == []
    else:
        assert len(imp) == 19 and abs(sum(x.importance for x in imp) - 1) < 1e-9
        assert [x.importance for x in imp] == sorted((x.importance for x in imp), reverse=True)


def test_logistic_regression_reaches_the_optimum(spark, run):
    train = run.table().where(~F.col("is_test"))
    weighted = models.with_weights(train).select(vector_to_array("std").alias("x"), "label", "weight").collect()
    x = np.array([r.x for r in weighted])
    y = np.array([r.label for r in weighted], dtype=float)
    w = np.array([r.weight for r in weighted])
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    penalty = np.r_[np.ones(x.shape[1]), 0.0]
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + penalty * beta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    got = dict(models.coefficients(run.model("logistic_regression")))
    names = [f for f, _ in models.coefficients(run.model("logistic_regression"))]
    for i, name in enumerate(names):
        want = beta[i]
        assert abs(got[name] - want) <= max(1e-4 * abs(want), 1e-6), (name, got[name], want)


def test_prediction_run_scores_holdout_and_writes_exports(spark, small_dir, run):
    from delaylens.operators.evaluation import roc_auc

    scores = model_jobs.delay_prediction_run(spark, small_dir)
    assert scores.count() == run.table().where("is_test").count()
    auc = roc_auc(scores).first().auc
    assert auc >= 0.70
    bands = {r.risk_level for r in scores.select("risk_level").distinct().collect()}
    assert bands <= {"Low", "Medium", "High", None}


def test_pending_scores_are_consistent(spark, small_dir, run):
    by_supplier = model_jobs.pending_risk_by_supplier(spark, small_dir).collect()
    for r in by_supplier:
        assert 0 <= r.avg_delay_probability <= 1 and r.high_risk <= r.open_shipments
        assert abs(r.expected_delays - r.avg_delay_probability * r.open_shipments) < 1e-9
    dist = model_jobs.pending_risk_distribution(spark, small_dir).collect()
    assert [r.risk_level for r in dist] == ["Low", "Medium", "High"]

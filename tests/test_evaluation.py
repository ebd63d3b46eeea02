"""Evaluation and risk operators on small scored tables built here, against brute force."""

from __future__ import annotations

import itertools

import numpy as np

from delaylens.operators import evaluation

SCHEMA = ("shipment_id bigint, supplier_id bigint, transport_mode string, order_value decimal(12,2), "
          "expected_days int, is_delayed int, delay_days int, delay_probability double, predicted_delay int")


def scored(spark, rows):
    full = [(i, 1, "Sea", None, 3, y, dd, p, int(p > 0.5)) for i, (y, p, dd) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def brute_auc(rows):
    pos = [p for y, p, _ in rows if y == 1]
    neg = [p for y, p, _ in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(7)
    rows = [(int(rng.integers(0, 2)), float(np.round(rng.random(), 2)), 3) for _ in range(300)]
    got = evaluation.roc_auc(scored(spark, rows)).first().auc
    assert abs(got - brute_auc(rows)) < 1e-12


def test_auc_of_equal_scores_is_half_and_one_class_is_null(spark):
    assert evaluation.roc_auc(scored(spark, [(1, 0.4, 1), (0, 0.4, 0), (0, 0.4, 0)])).first().auc == 0.5
    assert evaluation.roc_auc(scored(spark, [(1, 0.4, 1), (1, 0.9, 2)])).first().auc is None


def test_roc_curve_drops_collinear_points(spark):
    rows = [(1, 0.9, 1), (1, 0.8, 1), (1, 0.7, 1), (0, 0.2, 0), (0, 0.1, 0)]
    pts = [(r.threshold, r.fpr, r.tpr) for r in evaluation.roc_curve(scored(spark, rows)).collect()]
    assert pts == [(float("inf"), 0.0, 0.0), (0.9, 0.0, 1 / 3), (0.7, 0.0, 1.0), (0.1, 1.0, 1.0)]


def test_histogram_constant_scores_widen_range(spark):
    rows = [(1, 0.4, 1)] * 3
    h = evaluation.probability_histogram(scored(spark, rows)).collect()
    assert len(h) == 30 and abs(h[0].lower + 0.1) < 1e-12 and abs(h[-1].upper - 0.9) < 1e-12
    assert abs(sum(r.density * (r.upper - r.lower) for r in h) - 1.0) < 1e-9

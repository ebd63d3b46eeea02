"""Jobs on open shipments: money at risk, reasons, drift, better routes and alerts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from delaylens.operators.drift import feature_drift
from delaylens.operators.features import CATEGORY_CODES, FEATURES
from delaylens.plans import model_jobs
from delaylens.plans.modelling import model_run


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return model_run(spark, small_dir)


def test_value_at_risk_matches_the_scored_rows(spark, small_dir, run):
    rows = model_jobs.pending_scores(spark, small_dir, ("supplier_id", "order_value")).collect()
    want = defaultdict(lambda: [0, None, None])
    for r in rows:
        own = want[r.supplier_id]
        own[0] += 1
        if r.order_value is not None:
            own[1] = (own[1] or 0) + r.order_value
            own[2] = (own[2] or 0) + r.delay_probability * float(r.order_value)
    got = {r.supplier_id: r for r in model_jobs.pending_value_at_risk(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, (n, value, at_risk) in want.items():
        assert (got[k].open_shipments, got[k].open_order_value) == (n, value)
        assert got[k].value_at_risk == (None if at_risk is None else pytest.approx(at_risk))


def test_reasons_of_open_shipments(spark, small_dir, run):
    rows = model_jobs.pending_risk_reasons(spark, small_dir).collect()
    assert {r["rank"] for r in rows} == {1, 2, 3} and all(r.contribution > 0 for r in rows)


def _plain_drift(name: str, a: np.ndarray, b: np.ndarray) -> float:
    values = np.union1d(a, b)
    if name in CATEGORY_CODES:
        return sum(abs((a == v).mean() - (b == v).mean()) for v in values) / 2
    return max(abs((a <= v).mean() - (b <= v).mean()) for v in values)


def test_drift_matches_numpy(spark):
    dice = np.random.default_rng(2)
    scale = np.logspace(-2, 6, 19)
    sides = [np.round(dice.normal(shift, 1, (n, 19)) * scale, 1) for shift, n in ((0, 700), (0.4, 300))]
    for side in sides:
        side[:, [FEATURES.index(c) for c in CATEGORY_CODES]] = dice.integers(0, 4, (len(side), 4))
    frames = [spark.createDataFrame([(row.tolist(),) for row in side], "features array<double>") for side in sides]
    got = feature_drift(*frames).collect()
    assert [r.feature for r in got] == FEATURES
    for k, r in enumerate(got):
        a, b = sides[0][:, k], sides[1][:, k]
        assert (r.delivered_mean, r.open_mean) == (pytest.approx(a.mean()), pytest.approx(b.mean()))
        assert r.drift == pytest.approx(_plain_drift(r.feature, a, b)), r.feature
    assert {r.drift for r in feature_drift(frames[0], frames[0]).collect()} == {0.0}
    empty = feature_drift(frames[0], frames[1].limit(0)).collect()
    assert len(empty) == 19 and {(r.open_mean, r.drift) for r in empty} == {(None, None)}

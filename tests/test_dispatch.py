"""Calibrated probabilities, expected days late and the ranked worklist of open shipments."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens.operators.calibration import fit_calibration
from delaylens.operators.ordering import numbered
from delaylens.plans import model_jobs
from delaylens.sources.tables import read_table


def _plain_calibration(rows: list[tuple]) -> tuple[list, list]:
    """Pooled shares of late rows: two neighbours are merged while the later one has the smaller share."""
    by_score, blocks = defaultdict(list), []
    for score, late in rows:
        by_score[score].append(late)
    for score in sorted(by_score):
        blocks.append(([score], by_score[score]))
        while len(blocks) > 1 and np.mean(blocks[-2][1]) >= np.mean(blocks[-1][1]):
            last, own = blocks.pop(), blocks.pop()
            blocks.append((own[0] + last[0], own[1] + last[1]))
    return [s for scores, _ in blocks for s in scores], [np.mean(late) for scores, late in blocks for _ in scores]


def test_calibration_matches_a_plain_version(spark):
    dice = np.random.default_rng(5)
    rows = [(round(float(p), 2), int(dice.random() < p * p)) for p in dice.uniform(0.1, 0.9, 2000)]
    model = fit_calibration(spark.createDataFrame(rows, "delay_probability double, is_delayed int"))
    asked = [float(x) for x in np.linspace(0, 1, 457)]
    got = model.transform(spark.createDataFrame([(x,) for x in asked], "delay_probability double")).collect()
    want = np.interp(asked, *_plain_calibration(rows))
    assert [r.calibrated_probability for r in got] == pytest.approx(list(want))


def test_calibrated_shares_equal_the_delays(spark, small_dir):
    rows = model_jobs.calibrate_delay_probabilities(spark, small_dir).orderBy("delay_probability").collect()
    tested = defaultdict(list)
    for r in rows:
        if not r.is_open:
            tested[round(r.calibrated_probability, 12)].append(r.is_delayed)
    assert all(np.mean(late) == pytest.approx(share) for share, late in tested.items())
    values = [r.calibrated_probability for r in rows]
    assert values == sorted(values) and {r.is_delayed for r in rows if r.is_open} == {None}


def test_days_late_beat_the_mean(spark, small_dir):
    rows = model_jobs.pending_holding_cost(spark, small_dir).collect()
    assert len(rows) == model_jobs.pending_scores(spark, small_dir).count()
    assert all(r.expected_delay_days >= 0 and r.expected_holding_cost == 50 * r.expected_delay_days for r in rows)
    run = model_jobs.model_run(spark, small_dir)
    table = run.table().where("delay_days is not null")
    usual = table.where("not is_test").agg(F.avg("delay_days")).first()[0]
    tested = run.model("days_late").transform(table.where("is_test")).select("delay_days", "expected_delay_days").toPandas()
    error = ((tested.delay_days - tested.expected_delay_days) ** 2).mean()
    assert error <= 0.97 * ((tested.delay_days - usual) ** 2).mean()
    assert tested.expected_delay_days.mean() == pytest.approx(tested.delay_days.mean(), rel=0.25)


def test_numbers_follow_the_order(spark, tmp_path):
    rows = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("x"))
    got = numbered(rows, [F.col("x").desc()], "place", str(tmp_path / "rows")).collect()
    assert len(got) == 5000 and all(r.place == 5000 - r.x for r in got)
    assert numbered(rows.limit(0), [F.col("x")], "place", str(tmp_path / "none")).count() == 0


def test_dispatch_plan_ranks_every_accepted_shipment(spark, small_dir):
    plan = model_jobs.daily_dispatch_plan(spark, small_dir).collect()
    accepted = {r.shipment_id: r for r in model_jobs.loading.load_pending_shipments(spark, small_dir, model_jobs.run_dir(spark, "test")).accepted.collect()}
    assert sorted(r.shipment_id for r in plan) == sorted(accepted)
    order = lambda r: (r.value_at_risk is None, -(r.value_at_risk or 0), r.shipment_id)
    assert [r.priority for r in sorted(plan, key=order)] == list(range(1, len(plan) + 1))
    raw = model_jobs.score_pending_shipments(spark, small_dir)
    scores = {r.shipment_id: (r.delay_probability, r.risk_level) for r in raw.where("shipment_id is not null").collect()}
    lanes = {r.route_id: (r.origin_city, r.dest_city) for r in read_table(spark, small_dir, "routes").collect()}
    for r in plan:
        own = accepted[r.shipment_id]
        assert (r.supplier_id, r.route_id, r.order_value) == (own.supplier_id, own.route_id, own.order_value)
        if None in (r.supplier_id, r.route_id):
            assert (r.delay_probability, r.risk_level, r.value_at_risk, r.new_route_id) == (None,) * 4
            continue
        assert (r.delay_probability, r.risk_level) == scores[r.shipment_id]
        assert r.value_at_risk == (None if r.order_value is None else r.delay_probability * float(r.order_value))
        if r.new_route_id is not None:
            assert r.risk_level == "High" and r.new_route_id != r.route_id and lanes[r.new_route_id] == lanes[r.route_id]
    assert any(r.new_route_id for r in plan)

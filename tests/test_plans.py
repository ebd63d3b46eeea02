"""Physical plans: one fact scan for multi-factor reports, pruned columns, pushed filters,
no Python in the hot path, and no single-task window over fact rows."""

from __future__ import annotations

import re

import pytest

from delaylens.plans import jobs, model_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.root_cause_rates, jobs.risk_factor_lift, jobs.delay_summary])
def test_one_scan_of_shipments(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("shipments.parquet") == 1, plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.delay_by_mode(spark, small_dir))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", read)) == {"order_value", "delay_days", "is_delayed", "transport_mode"}


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(jobs.supplier_risk(spark, small_dir))
    assert "PushedFilters: [IsNotNull(supplier_id)" in plan


@pytest.mark.parametrize("job", [jobs.mode_delay_rates, jobs.monthly_delay_rates, jobs.risk_factor_lift])
def test_shipments_are_summed_before_the_supplier_join(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    supplier_join = plan.index("Join Inner, (supplier_id")
    assert "Aggregate [supplier_id" in plan[supplier_join:], plan


ALL_JOBS = [jobs.delay_by_mode, jobs.supplier_scorecard, jobs.route_performance, jobs.monthly_trend,
            jobs.supplier_monthly_trend, jobs.worst_suppliers_by_country, jobs.duplicate_shipment_ids,
            jobs.approx_delay_quantiles_by_supplier, model_jobs.feature_matrix, model_jobs.encode_categories]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan

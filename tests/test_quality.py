"""Quality checks and validated loads against DuckDB; sketches against brute force."""

from __future__ import annotations

import math

import pytest
from delaylens.plans import jobs
from tests.oracle import duck


def test_constraint_violations_has_all_rows(spark, odd_dir):
    rows = jobs.constraint_violations(spark, odd_dir).collect()
    assert len(rows) == 17
    by_name = {(r.table_name, r.constraint_name): r.violations for r in rows}
    assert by_name[("shipments", "shipment_id_unique")] > 0
    assert by_name[("shipments", "supplier_id_fk")] > 0


QUANTILE_JOBS = [
    (jobs.approx_delay_quantiles_by_mode, "transport_mode"),
    (jobs.approx_delay_quantiles_by_route, "route_id"),
    (jobs.approx_delay_quantiles_by_supplier, "supplier_id"),
]


@pytest.mark.parametrize("job,key", QUANTILE_JOBS, ids=[k for _, k in QUANTILE_JOBS])
def test_quantiles_within_rank_error(spark, odd_dir, job, key):
    con = duck(odd_dir)
    values = {}
    for k, v in con.sql(
        f"SELECT {key}, delay_days FROM shipments WHERE is_delayed = 1 AND delay_days IS NOT NULL"
    ).fetchall():
        values.setdefault(k, []).append(v)
    rows = job(spark, odd_dir).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[r[key]])
        n = len(vals)
        assert r.delayed_shipments == n
        for q, v in ((0.5, r.p50_delay_days), (0.9, r.p90_delay_days), (0.99, r.p99_delay_days)):
            assert v in vals
            assert sum(x <= v for x in vals) >= math.ceil((q - 0.01) * n)
            assert sum(x >= v for x in vals) >= math.ceil((1 - q - 0.01) * n)


DISTINCT_JOBS = [
    (jobs.approx_distinct_suppliers_by_route, "route_id", "supplier_id", "shipments", "approx_suppliers"),
    (jobs.approx_distinct_shipments_by_supplier, "supplier_id", "shipment_id", "rows", "approx_shipments"),
]


@pytest.mark.parametrize("job,key,counted,rows_col,approx_col", DISTINCT_JOBS, ids=["by_route", "by_supplier"])
def test_distinct_within_five_percent(spark, odd_dir, job, key, counted, rows_col, approx_col):
    exact = {
        k: (n, d)
        for k, n, d in duck(odd_dir).sql(
            f"SELECT {key}, COUNT(*), COUNT(DISTINCT {counted}) FROM shipments WHERE {key} IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    rows = job(spark, odd_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, d = exact[r[key]]
        assert r[rows_col] == n
        assert abs(r[approx_col] - d) <= 0.05 * d


def test_route_overrun_quantiles_within_rank_error(spark, odd_dir):
    values = {}
    for rid, avg, v in duck(odd_dir).sql(
        "SELECT r.route_id, r.avg_days, sh.actual_days - r.avg_days FROM shipments sh "
        "JOIN (SELECT DISTINCT route_id, avg_days FROM routes WHERE route_id IS NOT NULL) r ON sh.route_id = r.route_id "
        "WHERE sh.actual_days IS NOT NULL AND r.avg_days IS NOT NULL"
    ).fetchall():
        values.setdefault((rid, avg), []).append(v)
    rows = jobs.route_overrun_quantiles(spark, odd_dir).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[(r.route_id, r.avg_days)])
        n = len(vals)
        assert r.shipments == n
        for q, v in ((0.5, r.p50_overrun_days), (0.9, r.p90_overrun_days), (0.99, r.p99_overrun_days)):
            assert v in vals
            assert sum(x <= v for x in vals) >= math.ceil((q - 0.01) * n)
            assert sum(x >= v for x in vals) >= math.ceil((1 - q - 0.01) * n)

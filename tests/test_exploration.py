"""Exploratory reports and further breakdowns against the same results run by DuckDB."""

from __future__ import annotations

import pytest

from delaylens.operators import breakdowns
from delaylens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_supplier_delay_drift_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(jobs.supplier_delay_drift(spark, d), duck(d), breakdowns.SUPPLIER_DELAY_DRIFT_SQL, ordered=True)

"""Typed readers, CSV round trips and the export jobs."""

from __future__ import annotations

import csv
from delaylens.sources.tables import column_names
from tests.oracle import rows_of


def _sorted(df):
    return sorted(rows_of(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_declared_columns():
    assert len(column_names("shipments")) == 16
    assert len(column_names("pending_shipments")) == 13
    assert column_names("suppliers")[3] == "reliability_score"

"""Connected components leave one table behind, however many steps they take."""

from __future__ import annotations

from pathlib import Path

from delaylens.llm.components import connected_components
from delaylens.session import shared_dir


def test_tables_of_earlier_steps_are_deleted(spark):
    folder = Path(shared_dir(spark)) / "delaylens" / "components"
    tables = lambda: set(folder.iterdir()) if folder.exists() else set()
    before = tables()
    found = connected_components(spark.range(12).selectExpr("id AS a", "id + 1 AS b"))
    assert {(r.node, r.component) for r in found.collect()} == {(n, 0) for n in range(1, 13)}
    assert sum(any(t.glob("*.parquet")) for t in tables() - before) == 1

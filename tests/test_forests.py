"""Forests and the logistic regression: all rows used, forests scored in one pass, models saved whole."""

from __future__ import annotations

import numpy as np
import pytest

from delaylens.operators import models
from delaylens.operators.features import FEATURES
from delaylens.operators.forests import Forest, joined


@pytest.fixture(scope="module")
def rows(spark):
    """Late if exactly one of two flags is set, by a number of days; the third feature is noise and the rest are constant."""
    rng = np.random.default_rng(2)
    flags, noise, keys = rng.integers(0, 2, (3000, 2)), rng.normal(size=3000), rng.integers(-(1 << 63), 1 << 63, 3000).tolist()
    rest = [1.0] * (len(FEATURES) - 3)
    data = [
        ([float(a), float(b), float(x), *rest], int(a != b), int(a != b) * (3 + int(b)), key, key)
        for (a, b), x, key in zip(flags, noise, keys, strict=True)
    ]
    table = spark.createDataFrame(data, "features array<double>, label int, delay_days int, _h1 long, _h2 long")
    return models.assemble(table, {f: (0.0, 1.0) for f in FEATURES}).persist()


@pytest.mark.parametrize("name", ["random_forest", "logistic_regression"])
def test_fits_learn_from_all_rows(rows, name):
    few, all_rows = (
        models.score(models.fit(name, rows, models.ModelSettings(forest_trees=4, trees_per_part=2, forest_depth=3, most_rows=n)), rows)
        .select("delay_probability").toPandas() for n in (100, 10_000)
    )
    assert np.allclose(few, all_rows, atol=1e-12)


def test_forest_follows_the_labels_and_scores_in_one_pass(rows):
    model = models.fit("random_forest", rows, models.ModelSettings(forest_trees=30, trees_per_part=10, forest_candidates=19, forest_depth=4))
    scored = models.score(model, rows)
    assert scored._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert all(r.predicted_delay == r.label for r in scored.collect())
    means = np.mean([part.transform(rows).select(f"probability_{k}").toPandas().to_numpy() for k, part in enumerate(model.stages)], axis=0)
    assert np.allclose(means, scored.select("delay_probability").toPandas())
    assert joined(model.stages, "p").getNumTrees == 30


def test_days_late_survive_saving(rows, tmp_path):
    model = models.fit(models.DAYS_LATE, rows, models.ModelSettings(days_late_trees=40, days_late_depth=7))
    model.write().overwrite().save(str(tmp_path / "model"))
    found = Forest.load(str(tmp_path / "model")).transform(rows).select("delay_days", "expected_delay_days").toPandas()
    assert abs(found.expected_delay_days.mean() - found.delay_days.mean()) < 0.1
    assert found.corr().iloc[0, 1] > 0.95

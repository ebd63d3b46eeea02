"""Boosted trees: same trees for any partitioning, all rows used, splits and scores right, models saved whole."""

from __future__ import annotations

import numpy as np
import pytest

from delaylens.operators import models
from delaylens.operators.boosting import BINS, BoostedTrees, fit_bins, fit_boosted_trees
from delaylens.operators.features import FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    """Late if exactly one of two flags is set; the third feature is noise and the rest are constant."""
    rng = np.random.default_rng(1)
    flags, noise = rng.integers(0, 2, (3000, 2)), rng.normal(size=3000)
    rest = [1.0] * (len(FEATURES) - 3)
    data = [([float(a), float(b), float(x), *rest], int(a != b), i, i) for i, ((a, b), x) in enumerate(zip(flags, noise, strict=True))]
    return spark.createDataFrame(data, "features array<double>, label int, _h1 long, _h2 long").persist()


def test_trees_do_not_depend_on_the_partitions(rows):
    one, many = (fit_boosted_trees(r, len(FEATURES), 3, 4, 0.1, 8).getOrDefault("fitted") for r in (rows.coalesce(1), rows.repartition(7)))
    assert one == many


def test_boosted_trees_learn_from_all_rows(rows):
    few, all_rows = (
        models.fit("gradient_boosting", rows, models.ModelSettings(boosting_rounds=2, most_rows=n)).getOrDefault("fitted") for n in (100, 10_000)
    )
    assert few == all_rows


def test_scores_survive_saving_and_follow_the_labels(rows, tmp_path):
    model = fit_boosted_trees(rows, len(FEATURES), 60, 3, 0.3, 4)
    model.write().overwrite().save(str(tmp_path / "model"))
    scored = models.score(BoostedTrees.load(str(tmp_path / "model")), rows).collect()
    assert all(r.predicted_delay == r.label and abs(r.delay_probability - r.label) < 0.05 for r in scored)
    assert abs(model.importances.sum() - 1) < 1e-9 and model.importances[:2].sum() > 0.9


def test_first_split_is_the_best_of_all(spark):
    x, late = np.arange(20.0), np.array([0] * 13 + [1] * 7)
    data = [([float(a)], int(b)) for a, b in zip(x, late, strict=True)]
    model = fit_boosted_trees(spark.createDataFrame(data, "features array<double>, label int"), 1, 1, 1, 1.0, 1)
    found = [r.delay_probability for r in model.transform(spark.createDataFrame(data, "features array<double>, label int")).collect()]
    share = 8 / 22
    low, high = np.log(share / (1 - share)) + np.array([-13 * share, 7 * (1 - share)]) / (np.array([13, 7]) * share * (1 - share) + 1)
    assert np.allclose(found, 1 / (1 + np.exp(-np.where(late, high, low))), atol=1e-5)


def test_bins_hold_like_numbers_of_rows_and_keep_rare_flags(spark):
    data = [([float(i), float(i == 0), 1000 + i / 5000, 7.0], 0) for i in range(5000)]
    bins = fit_bins(spark.createDataFrame(data, "features array<double>, label int"), 4)
    x = np.array([f for f, _ in data])
    for f in (0, 2):
        counts = np.bincount(np.searchsorted(bins.edges[f], x[:, f], "right"))
        assert len(counts) == BINS and counts.max() < 2.5 * len(data) / BINS
    assert bins.sizes[1] == 2 and bins.sizes[3] == 1


def test_no_rows_and_one_class(spark):
    schema = "features array<double>, label int"
    for data in ([], [([1.0, 2.0], 1)] * 5):
        model = fit_boosted_trees(spark.createDataFrame(data, schema), 2, 2, 2, 0.1, 2)
        score = model.transform(spark.createDataFrame([([1.0, 2.0], 1)], schema)).first().delay_probability
        assert 0.5 <= score <= 1

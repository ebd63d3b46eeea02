"""Evaluation tables, the choice of the best model, and the backtest. Scores and shipments are made up."""

from __future__ import annotations

import datetime
from dataclasses import replace

import numpy as np
import pytest

from delaylens.operators import models
from delaylens.plans.modelling import model_run


def test_best_model_by_either_auc(spark):
    metrics = spark.createDataFrame(
        [("gradient_boosting", 0.8, 0.9), ("random_forest", 0.8, 0.7), ("logistic_regression", 0.7, 0.9)], "model string, auc double, cv_auc double"
    )
    best = lambda **by: models.pick_best(metrics, **by).where("is_best").first().model
    assert best() == "random_forest" and best(select_by="cv_auc") == "gradient_boosting"
    with pytest.raises(ValueError, match="auc or cv_auc"):
        best(select_by="recall")

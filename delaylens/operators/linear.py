"""Logistic regression by Newton's method, for tables of any length.

Each step reads all rows once and sums their gradients and curvatures in the tasks, so rows are neither shuffled nor kept,
and few steps lead to the optimum.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted coefficients, the intercept last. ``transform`` adds ``delay_probability`` to rows with standardised features ``std``."""

    fitted = Param(Params._dummy(), "fitted", "coefficients as JSON")

    @property
    def coefficients(self) -> list[float]:
        return json.loads(self.getOrDefault("fitted"))

    def _transform(self, df: DataFrame) -> DataFrame:
        *slopes, intercept = self.coefficients
        products = F.zip_with(vector_to_array("std"), F.array(*[F.lit(c) for c in slopes]), lambda x, c: x * c)
        return df.withColumn("delay_probability", 1 / (1 + F.exp(-F.aggregate(products, F.lit(intercept), lambda a, b: a + b))))


def _sums(rows: DataFrame, beta: np.ndarray, weights: dict[int, float]) -> tuple[float, np.ndarray, np.ndarray]:
    """The weighted loss of all rows, its gradient and its curvature at ``beta``."""
    size = len(beta)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, curvature = 0.0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            x = np.ones((batch.num_rows, size))
            x[:, :-1] = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            late = batch["label"].to_numpy() == 1
            weight = np.where(late, weights[1], weights[0])
            score = x @ beta
            chance = 1 / (1 + np.exp(-score))
            loss += float(weight @ np.logaddexp(0, np.where(late, -score, score)))
            gradient += x.T @ (weight * (chance - late))
            curvature += x.T @ (x * (weight * chance * (1 - chance))[:, None])
        sums = np.concatenate([[loss], gradient, curvature.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], ["sums"])

    total = np.sum([row.sums for row in rows.mapInArrow(add, "sums array<double>").collect()], axis=0)
    return total[0], total[1 : size + 1], total[size + 1 :].reshape(size, size)


def fit_logistic(train: DataFrame, features: int, weights: dict[int, float], penalty: float, steps: int, tol: float) -> LogisticModel:
    """Minimise the weighted log-loss of ``train`` (``std`` and ``label``) plus ``penalty`` times half the squared norm of the coefficients.

    The intercept bears no penalty. If all rows have one label, it is infinite and the coefficients are 0."""
    beta = np.zeros(features + 1)
    if set(weights) != {0, 1}:
        beta[-1] = np.inf if 1 in weights else -np.inf
        return LogisticModel()._set(fitted=json.dumps(beta.tolist()))
    rows = train.select(vector_to_array("std").alias("x"), "label")
    ridge = np.append(np.full(features, penalty), 0.0)
    step, least = np.zeros(features + 1), np.inf
    for _ in range(steps):
        loss, gradient, curvature = _sums(rows, beta, weights)
        loss += ridge @ beta**2 / 2
        if loss > least * (1 + 1e-12):  # the step went too far
            step /= 2
            beta = beta - step
            continue
        least = loss
        step = -np.linalg.solve(curvature + np.diag(ridge), gradient + ridge * beta)
        beta = beta + step
        # The error after a step is about the square of the step.
        if np.abs(step).max() < tol**0.5:
            break
    return LogisticModel()._set(fitted=json.dumps(beta.tolist()))

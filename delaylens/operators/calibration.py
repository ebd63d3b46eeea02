"""Delay probabilities that match how often shipments are late."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, label: str = "is_delayed", score: str = "delay_probability") -> IsotonicRegressionModel:
    """The never falling function of ``score`` that is closest to ``label`` by least squares.

    It is a straight line between neighbouring scores and level outside them. Rows are summed per distinct
    score first. The model adds ``calibrated_probability`` to any table with ``score``.
    """
    shares = scored.groupBy(score).agg(F.avg(label).alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    return IsotonicRegression(
        featuresCol=score, labelCol="share", weightCol="rows", predictionCol="calibrated_probability"
    ).fit(shares)

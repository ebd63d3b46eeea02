"""Seeded, exact, stratified holdout split and cross-validation folds; class weights and
standardisation statistics of the training rows.

Rows are ordered within their class by a seeded 64-bit hash of their content (tie broken by
a second hash), so the order, and with it the split, is the same on every run and every
partitioning. The rank of a row in that order is computed with bucketed running sums (see
``ordering``): no class is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.operators.features import FEATURES
from delaylens.operators.ordering import prefix_sums

# Rows per hash bucket aimed for when ranking; only affects speed, never the result. At
# most 2**20 buckets per label are used, which bounds the broadcast bucket offsets.
ROWS_PER_BUCKET = 200_000


def largest_remainder_quota(class_counts: dict, total_test: int) -> dict:
    """Test rows per class: floor shares of ``total_test`` plus one for the classes with
    the largest remainders (ties to the smaller class label) until the total is reached."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    base = {c: (total_test * k) // n for c, k in class_counts.items()}
    rest = total_test - sum(base.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((total_test * class_counts[c]) % n), c))
    for c in by_remainder[:rest]:
        base[c] += 1
    return base


def ranked_within_label(rows: DataFrame, seed: int, label: str = "label",
                        keep_hash: bool = False) -> tuple[DataFrame, dict]:
    """Rows with ``_rank`` (1-based position within their label in seeded hash order) and
    the per-label row counts. With ``keep_hash`` the order columns ``_h1, _h2`` stay."""
    content = [F.col(c) for c in rows.columns]
    h1 = F.xxhash64(F.lit(seed), *content)
    h2 = F.xxhash64(F.lit(seed + 1), *content)
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    n = sum(counts.values())
    bits = max(0, min(20, math.ceil(math.log2(max(1, n) / ROWS_PER_BUCKET)))) if n else 0
    keyed = rows.withColumns({"_h1": h1, "_h2": h2}).withColumn(
        "_bucket", F.shiftright(F.col("_h1"), 64 - bits) if bits else F.lit(0).cast("long")
    )
    # Prefix sums run over (label, bucket) in order; subtracting the rows of the labels
    # before gives the rank inside the label.
    keyed = keyed.withColumns({"_one": F.lit(1).cast("long"), "_lb": F.struct(F.col(label), F.col("_bucket"))})
    ranked = prefix_sums(keyed, "_lb", [F.col("_h1"), F.col("_h2")], ["_one"])
    label_offset = _label_offsets(counts, label)
    ranked = ranked.join(F.broadcast(label_offset), label)
    ranked = ranked.withColumn("_rank", F.col("_one_before") - F.col("_label_offset") + 1)
    dropped = ["_bucket", "_one", "_lb", "_one_before", "_label_offset"] + ([] if keep_hash else ["_h1", "_h2"])
    return ranked.drop(*dropped), counts


def _label_offsets(counts: dict, label: str) -> DataFrame:
    spark = SparkSession.getActiveSession()
    ordered = sorted(counts, key=lambda c: (c is None, c))
    rows, running = [], 0
    for c in ordered:
        rows.append((c, running))
        running += counts[c]
    return spark.createDataFrame(rows, f"{label} int, _label_offset long")


def stratified_split(rows: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "label",
                     folds: int = 5, keep_hash: bool = False) -> DataFrame:
    """``rows`` with ``is_test`` and ``fold``: exactly ceil(test_size * n) test rows shared
    between classes by largest remainder, and training rows dealt round-robin to ``folds``
    stratified folds (``fold`` null on test rows)."""
    ranked, counts = ranked_within_label(rows, seed, label, keep_hash)
    total_test = math.ceil(test_size * sum(counts.values()) - 1e-9)
    quota = largest_remainder_quota(counts, total_test)
    spark_quota = _quota_frame(quota, label)
    out = ranked.join(F.broadcast(spark_quota), label)
    is_test = F.col("_rank") <= F.col("_quota")
    fold = F.when(~is_test, F.pmod(F.col("_rank") - F.col("_quota") - 1, F.lit(folds)).cast("int"))
    return out.withColumns({"is_test": is_test, "fold": fold}).drop("_rank", "_quota")


def _quota_frame(quota: dict, label: str) -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(c, q) for c, q in quota.items()], f"{label} int, _quota long")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label present: training rows and the balanced weight n / (2 * rows)."""
    g = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return g.select(label, "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight")).orderBy(label)


def standardize(train: DataFrame, features: str = "features") -> DataFrame:
    """Per feature: position, mean, population standard deviation and scale (std, or 1
    when std is 0) over the training rows. One aggregate pass."""
    aggs = []
    for i in range(len(FEATURES)):
        x = F.col(features)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = train.agg(*aggs)
    args = ", ".join(f"'{f}', {i}, m{i}, s{i}" for i, f in enumerate(FEATURES))
    long = wide.selectExpr(f"stack({len(FEATURES)}, {args}) AS (feature, position, mean, std)")
    return long.select(
        "feature", F.col("position").cast("int"), "mean", "std",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    ).orderBy("position")

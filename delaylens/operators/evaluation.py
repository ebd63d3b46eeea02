"""Evaluation of a delay score against the actual label.

Input is any scored table with a 0/1 label column, a probability column and a 0/1
prediction column (defaults: ``is_delayed``, ``delay_probability``, ``predicted_delay``).
AUC and the ROC curve are exact: rows are grouped by distinct score and running counts are
formed with bucketed prefix sums, so no score order is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.ordering import next_values, prefix_sums

LABEL, SCORE, PRED = "is_delayed", "delay_probability", "predicted_delay"
# Slices of the score range used to spread running sums over tasks.
SCORE_BUCKETS = 4096


def _per_score(scored: DataFrame, label: str, score: str, keys: list[str] | None = None) -> DataFrame:
    return scored.groupBy(*(keys or []), F.col(score).alias("_s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("_neg"),
    )


def _bucket(descending: bool):
    b = F.floor(F.col("_s") * SCORE_BUCKETS).cast("long")
    return -b if descending else b


def roc_auc(scored: DataFrame, label: str = LABEL, score: str = SCORE, keys: list[str] | None = None) -> DataFrame:
    """One row ``auc`` per ``keys`` group (one row overall without keys): probability that a
    random positive outscores a random negative, ties counting one half; null when a class
    is missing."""
    keys = keys or []
    per = _per_score(scored, label, score, keys).withColumn("_b", _bucket(False))
    pre = prefix_sums(per, "_b", [F.col("_s")], ["_neg"], keys)
    wins = F.col("_pos").cast("decimal(38,0)") * (F.col("_neg_before") * 2 + F.col("_neg")).cast("decimal(38,0)")
    aggs = [F.sum(wins).alias("_w2"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")]
    agg = pre.groupBy(*keys).agg(*aggs) if keys else pre.agg(*aggs)
    return agg.select(*keys,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_w2").cast("double") / (F.lit(2.0) * F.col("_p") * F.col("_n"))).alias("auc")
    )


def roc_curve(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """ROC points ``point, threshold, fpr, tpr``: one per distinct score (descending),
    counting rows scored at or above it; interior points whose steps in equal their steps
    out are dropped, and (0, 0) at threshold +Infinity comes first."""
    per = _per_score(scored, label, score).withColumn("_b", _bucket(True))
    order = [F.col("_s").desc()]
    pre = prefix_sums(per, "_b", order, ["_pos", "_neg"])
    nxt = next_values(pre, "_b", order, ["_pos", "_neg"])
    first = (F.col("_pos_before") + F.col("_neg_before")) == 0
    last = F.col("next__pos").isNull()
    same_step = (F.col("_pos") == F.col("next__pos")) & (F.col("_neg") == F.col("next__neg"))
    kept = nxt.where(first | last | ~same_step).withColumn("_one", F.lit(1).cast("long"))
    numbered = prefix_sums(kept, "_b", order, ["_one"])
    totals = scored.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_P"), F.count(F.when(F.col(label) == 0, 1)).alias("_N")
    )
    pts = numbered.crossJoin(F.broadcast(totals)).select(
        (F.col("_one_before") + 1).cast("int").alias("point"),
        F.col("_s").cast("double").alias("threshold"),
        F.try_divide((F.col("_neg_before") + F.col("_neg")).cast("double"), F.col("_N")).alias("fpr"),
        F.try_divide((F.col("_pos_before") + F.col("_pos")).cast("double"), F.col("_P")).alias("tpr"),
    )
    origin = totals.select(
        F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(pts).orderBy("point")


def confusion_counts(scored: DataFrame, label: str = LABEL, pred: str = PRED, keys: list[str] | None = None) -> DataFrame:
    """One row with tn, fp, fn, tp, or one per ``keys`` group."""
    y, p = F.col(label), F.col(pred)
    return (scored.groupBy(*keys) if keys else scored).agg(
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, label: str = LABEL, pred: str = PRED) -> DataFrame:
    """All four (actual, predicted) cells with their row counts, zeros included."""
    c = confusion_counts(scored, label, pred)
    return c.selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, shipments)"
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("shipments").cast("bigint"))


def _ratio0(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, label: str = LABEL, pred: str = PRED, keys: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support for 'On-Time' (0) and 'Delayed' (1), then
    accuracy, macro and weighted averages, for each ``keys`` group if given. Zero denominators give 0."""
    keys = keys or []
    c = confusion_counts(scored, label, pred, keys)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    s0, s1 = tn + fp, fn + tp
    m = c.select(
        *keys, p0.alias("p0"), r0.alias("r0"), _ratio0(2 * p0 * r0, p0 + r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _ratio0(2 * p1 * r1, p1 + r1).alias("f1_"), s1.alias("s1"),
        _ratio0(tn + tp, n).alias("acc"), n.alias("n"),
    )

    def w(a, b):
        return _ratio0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, prec, rec, f1, support):
        return F.struct(
            F.lit(name).alias("label"), prec.cast("double").alias("precision"), rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"), support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("On-Time", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("Delayed", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1_"), F.col("n")),
    )
    return m.select(*keys, F.explode(rows).alias("r")).select(*keys, "r.*")


def probability_histogram(scored: DataFrame, bins: int = 30, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Per actual class present: ``bins`` equal bins over that class's own score range
    (widened by 0.5 each way when constant), last bin closed; count and density per bin,
    empty bins kept."""
    rows = scored.where(F.col(label).isin(0, 1))
    stats = rows.groupBy(F.col(label).cast("int").alias("actual")).agg(
        F.min(score).alias("_lo0"), F.max(score).alias("_hi0"), F.count(F.lit(1)).alias("_n")
    )
    stats = stats.select(
        "actual", "_n",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    stats = F.broadcast(stats)
    lo, hi, w = F.col("_lo"), F.col("_hi"), F.col("_w")

    def edge(i):
        return F.when(i >= bins, hi).otherwise(i * w + lo)

    x = F.col(score)
    guess = F.least(F.greatest(F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int"), F.lit(0)), F.lit(bins - 1))
    fixed = F.when(x < edge(guess), guess - 1).when((x >= edge(guess + 1)) & (guess != bins - 1), guess + 1).otherwise(guess)
    counted = rows.select(F.col(label).cast("int").alias("actual"), F.col(score)).join(stats, "actual").select(
        "actual", fixed.alias("bin")
    ).groupBy("actual", "bin").agg(F.count(F.lit(1)).alias("shipments"))
    grid = stats.select("actual", "_n", "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    b = F.col("bin")
    out = grid.join(counted, ["actual", "bin"], "left").select(
        "actual", "bin",
        (b * w + lo).alias("lower"),
        F.when(b == bins - 1, hi).otherwise((b + 1) * w + lo).alias("upper"),
        F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint").alias("shipments"),
        (F.coalesce(F.col("shipments"), F.lit(0)) / (F.col("_n") * w)).alias("density"),
    )
    return out.orderBy("actual", "bin")

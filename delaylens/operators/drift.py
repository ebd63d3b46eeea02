"""How far two sets of feature rows differ, feature by feature.

Every feature is counted by distinct value first, so what is ordered afterwards are values, not
rows, and running shares are formed in buckets (see ``ordering``), never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.features import CATEGORY_CODES, FEATURES
from delaylens.operators.ordering import prefix_sums

# Slices for each doubling of a value, by which running sums are spread over tasks.
SLICES = 16


def feature_drift(delivered: DataFrame, open_rows: DataFrame) -> DataFrame:
    """One row per feature: its mean on both sides and ``drift``, from 0 (alike) to 1 (disjoint).

    Both inputs have the array ``features``. For category codes, drift is half the sum of the
    differences between the shares of each code; for other features it is the largest difference
    between the shares of rows up to any value. Repeated rows count each time. A side without
    rows makes its mean and the drift null.
    """
    names = F.array(*[F.lit(f) for f in FEATURES])
    def counted(rows: DataFrame, side: str) -> DataFrame:
        values = rows.select(F.posexplode("features").alias("position", "value"))
        # Adding 0.0 turns -0.0 into 0.0.
        values = values.groupBy("position", (F.col("value") + F.lit(0.0)).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.select("position", "value", *[(F.col("n") if s == side else F.lit(0).cast("long")).alias(s) for s in ("delivered", "open")])

    values = counted(delivered, "delivered").unionByName(counted(open_rows, "open"))
    values = values.groupBy("position", "value").agg(F.sum("delivered").alias("delivered"), F.sum("open").alias("open"))
    slice_of = F.floor(F.signum("value") * F.log2(F.abs("value") + 1) * SLICES)
    running = prefix_sums(values.withColumn("slice", slice_of), "slice", [F.col("value")], ["delivered", "open"], ["position"])
    rows = values.groupBy("position").agg(
        F.sum("delivered").alias("n_delivered"), F.sum("open").alias("n_open"),
        F.sum(F.col("value") * F.col("delivered")).alias("sum_delivered"), F.sum(F.col("value") * F.col("open")).alias("sum_open"),
    )
    share = lambda count, total: F.try_divide(F.col(count).cast("double"), F.col(total))
    up_to = lambda side: F.try_divide((F.col(f"{side}_before") + F.col(side)).cast("double"), F.col(f"n_{side}"))
    is_code = F.get(names, F.col("position")).isin(*CATEGORY_CODES)
    apart = running.join(F.broadcast(rows), "position").groupBy("position").agg(
        (F.sum(F.abs(share("delivered", "n_delivered") - share("open", "n_open"))) / 2).alias("by_code"),
        F.max(F.abs(up_to("delivered") - up_to("open"))).alias("by_value"),
    )
    # All features are listed, also if neither side has rows.
    listed = delivered.sparkSession.range(len(FEATURES)).select(F.col("id").cast("int").alias("position"))
    return listed.join(rows, "position", "left").join(apart, "position", "left").orderBy("position").select(
        F.get(names, F.col("position")).alias("feature"), share("sum_delivered", "n_delivered").alias("delivered_mean"),
        share("sum_open", "n_open").alias("open_mean"), F.when(is_code, F.col("by_code")).otherwise(F.col("by_value")).alias("drift"),
    )

"""Approximate per-group statistics that stay cheap when one group is huge.

Quantiles use Spark's mergeable quantile summaries and distinct counts use HyperLogLog
sketches that stay as small as their group. Both are built per partition and merged, so a supplier holding a large share of
all rows never has its values gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Quantile summaries keep rank error below 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
# Base-2 logarithm of the HyperLogLog buckets: a relative standard deviation of 0.8%.
DISTINCT_LOG_BUCKETS = 14


def delay_quantiles(shipments: DataFrame, key: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ``key`` (null a group; groups without late rows absent): number of late rows
    with a known delay, and approximate 50th, 90th and 99th percentile of their delay_days.
    Each percentile is one of the group's values with rank error at most 1/accuracy."""
    late = shipments.where((F.col("is_delayed") == 1) & F.col("delay_days").isNotNull())
    g = late.groupBy(key).agg(
        F.count(F.lit(1)).alias("delayed_shipments"),
        F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        key, "delayed_shipments",
        F.col("_q")[0].cast("int").alias("p50_delay_days"),
        F.col("_q")[1].cast("int").alias("p90_delay_days"),
        F.col("_q")[2].cast("int").alias("p99_delay_days"),
    ).orderBy(F.col(key).asc_nulls_last())


def approx_distinct_by(shipments: DataFrame, key: str, counted: str, rows_name: str, approx_name: str,
                       log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Per non-null ``key``: exact row count and the approximate number of distinct
    non-null ``counted`` values (0 when all are null)."""
    g = shipments.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.hll_sketch_estimate(F.hll_sketch_agg(counted, log_buckets)).cast("double").alias(approx_name),
    )
    return g.orderBy(key)


def approx_distinct_suppliers_by_route(shipments: DataFrame) -> DataFrame:
    """Per route: exact shipment rows and approximate distinct suppliers on it."""
    return approx_distinct_by(shipments, "route_id", "supplier_id", "shipments", "approx_suppliers")


def approx_distinct_shipments_by_supplier(shipments: DataFrame) -> DataFrame:
    """Per supplier: exact rows and approximate distinct shipment ids, to size re-sends."""
    return approx_distinct_by(shipments, "supplier_id", "shipment_id", "rows", "approx_shipments")


def route_overrun_quantiles(shipments: DataFrame, routes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per route row (route_id, scheduled avg_days): shipments with a known overrun and the
    approximate 50th, 90th and 99th percentile of actual_days minus avg_days, to set
    transit promises per lane. A route listed twice with different schedules gives two
    rows. Quantile summaries merge per partition, so a busy lane is never gathered whole."""
    rt = routes.where(F.col("route_id").isNotNull()).select("route_id", "avg_days").distinct()
    joined = shipments.select("route_id", "actual_days").join(rt, "route_id")
    over = joined.where(F.col("actual_days").isNotNull() & F.col("avg_days").isNotNull()).withColumn(
        "overrun", F.col("actual_days") - F.col("avg_days")
    )
    g = over.groupBy("route_id", "avg_days").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("overrun", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "route_id", "avg_days", "shipments",
        F.col("_q")[0].cast("int").alias("p50_overrun_days"),
        F.col("_q")[1].cast("int").alias("p90_overrun_days"),
        F.col("_q")[2].cast("int").alias("p99_overrun_days"),
    ).orderBy("route_id", "avg_days")

"""Delay records as they were known on a shipment's order date.

An outcome is known once the shipment has arrived, ``actual_days`` after its order date. Outcomes are
summed per key and day before anything is ordered, so a supplier with a large share of all shipments
has no more rows to order than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_before(outcomes: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """For each ``key`` and ``order_date`` of ``rows``: the outcomes known on earlier days, and how many were late.

    ``outcomes`` holds delivered shipments. Those without a date or label, or with negative or null
    ``actual_days``, have no outcome. Null keys and dates are left out.
    """
    arrived = outcomes.where("order_date is not null and is_delayed is not null and actual_days >= 0").groupBy(
        key, F.date_add("order_date", F.col("actual_days")).alias("order_date")
    ).agg(F.count(F.lit(1)).alias("known"), F.sum("is_delayed").alias("late"))
    asked = rows.select(key, "order_date").distinct().withColumns({c: F.lit(0).cast("long") for c in ("known", "late")})
    days = arrived.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    days = days.where(F.col(key).isNotNull() & F.col("order_date").isNotNull()).groupBy(key, "order_date").agg(
        F.sum("known").alias("known"), F.sum("late").alias("late"), F.max("asked").alias("asked")
    )
    earlier = Window.partitionBy(key).orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns({c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("known", "late")}).where("asked").drop("asked")


def delay_history_features(outcomes: DataFrame, rows: DataFrame) -> DataFrame:
    """Each row of ``rows`` with the number and delay rate of its supplier's and its route's earlier outcomes.

    ``rows`` are delivered or open shipments; repeats stay. A row never sees its own outcome, nor any
    that became known on its order date or later. Without earlier outcomes, a key or a date, the count
    is 0 and the rate null.
    """
    found = rows.select("shipment_id", "order_date", "supplier_id", "route_id")
    for name in ("supplier", "route"):
        key, count = f"{name}_id", F.coalesce("known", F.lit(0))
        found = found.join(known_before(outcomes, rows, key), [key, "order_date"], "left").withColumns(
            {f"{name}_outcomes": count, f"{name}_delay_rate": F.try_divide(F.col("late").cast("double"), F.col("known"))}
        ).drop("known", "late")
    return found.select(
        "shipment_id", "order_date", "supplier_id", "route_id",
        "supplier_outcomes", "supplier_delay_rate", "route_outcomes", "route_delay_rate",
    )


DELAY_HISTORY_FEATURES_SQL = """
WITH outcomes AS (
  SELECT supplier_id, route_id, is_delayed, order_date + actual_days AS known_on
  FROM shipments WHERE order_date IS NOT NULL AND is_delayed IS NOT NULL AND actual_days >= 0
),
by_supplier AS (
  SELECT a.supplier_id, a.order_date, count(*) AS n, avg(o.is_delayed) AS rate
  FROM (SELECT DISTINCT supplier_id, order_date FROM shipments) a
  JOIN outcomes o ON o.supplier_id = a.supplier_id AND o.known_on < a.order_date GROUP BY ALL
),
by_route AS (
  SELECT a.route_id, a.order_date, count(*) AS n, avg(o.is_delayed) AS rate
  FROM (SELECT DISTINCT route_id, order_date FROM shipments) a
  JOIN outcomes o ON o.route_id = a.route_id AND o.known_on < a.order_date GROUP BY ALL
)
SELECT s.shipment_id, s.order_date, s.supplier_id, s.route_id,
       coalesce(bs.n, 0) AS supplier_outcomes, bs.rate AS supplier_delay_rate,
       coalesce(br.n, 0) AS route_outcomes, br.rate AS route_delay_rate
FROM shipments s
LEFT JOIN by_supplier bs ON s.supplier_id = bs.supplier_id AND s.order_date = bs.order_date
LEFT JOIN by_route br ON s.route_id = br.route_id AND s.order_date = br.order_date
"""

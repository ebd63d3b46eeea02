"""Where delays concentrate, and which suppliers are late more often than others in their place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators.cleaning import trimmed
from delaylens.operators.joins import supplier_partials

TEXT_TRAITS = ["country", "tier", "product_category", "transport_mode"]
FLAG_TRAITS = ["weather_risk", "port_congestion", "supplier_issue", "demand_spike"]
TRAITS = TEXT_TRAITS + FLAG_TRAITS


def _summed(counts: DataFrame, *more: str) -> DataFrame:
    return counts.groupBy(*TRAITS, *more).agg(F.sum("shipments").alias("shipments"), F.sum("delayed").alias("delayed"))


def _trait_counts(shipments: DataFrame, suppliers: DataFrame, routes: DataFrame) -> DataFrame:
    """Joined shipments and delays per set of traits; null where a row lacks a trait."""
    rows = shipments.where("is_delayed is not null").withColumns(
        {c: F.lower(trimmed(c)) for c in ("product_category", "transport_mode")} | {c: F.when(F.col(c) == 1, 1) for c in FLAG_TRAITS}
    )
    measures = {"shipments": F.lit(1), "delayed": F.col("is_delayed")}
    summed = supplier_partials(rows, routes, measures, ("product_category", "transport_mode", *FLAG_TRAITS))
    own = suppliers.select("supplier_id", *[F.lower(trimmed(c)).alias(c) for c in ("country", "tier")])
    return _summed(summed.join(own, "supplier_id"))


def _without_rare_texts(counts: DataFrame, least_percent: int) -> DataFrame:
    """``counts`` with the ``total`` of all shipments, and without text traits that too few of them have: no
    combination with such a trait can be frequent.

    At most ``100 / least_percent`` values of each trait remain, so the one row that lists them is small.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("trait"), F.col(c).alias("value")) for c in TEXT_TRAITS]))
    sums = counts.select(each.alias("t"), "shipments").where("t.value is not null").groupBy("t.trait", "t.value").agg(F.sum("shipments").alias("n"))
    total = counts.agg(F.sum("shipments").alias("total"))
    usual = sums.crossJoin(F.broadcast(total)).where(F.col("n") * 100 >= F.col("total") * least_percent).agg(
        *[F.collect_set(F.when(F.col("trait") == c, F.col("value"))).alias(f"usual_{c}") for c in TEXT_TRAITS]
    )
    kept = {c: F.when(F.array_contains(f"usual_{c}", F.col(c)), F.col(c)) for c in TEXT_TRAITS}
    return _summed(counts.crossJoin(F.broadcast(total.crossJoin(usual))).withColumns(kept), "total")


def delay_hotspots(shipments: DataFrame, suppliers: DataFrame, routes: DataFrame, least_percent: int = 1) -> DataFrame:
    """Combinations of traits with at least ``least_percent`` of all joined shipments, and a higher delay rate
    than every combination with one trait less.

    Traits are the supplier's country and tier, the shipment's category and mode (trimmed and lower-cased)
    and each risk flag that is 1. A column is null where the combination has no such trait. Rows are summed
    per set of traits first; each set then adds its sums to all its subsets. A shipment belongs to at most 256
    combinations, so no more than ``25,600 / least_percent`` are frequent, whatever the size of the input.
    """
    counts = _without_rare_texts(_trait_counts(shipments, suppliers, routes), least_percent)
    none = {c: F.lit(None).cast(counts.schema[c].dataType) for c in TRAITS}
    for traits in (FLAG_TRAITS, TEXT_TRAITS):
        for c in traits:
            counts = counts.withColumn(c, F.explode(F.when(F.col(c).isNull(), F.array(none[c])).otherwise(F.array(F.col(c), none[c]))))
        counts = _summed(counts, "total")
    frequent = counts.where(F.col("shipments") * 100 >= F.col("total") * least_percent)

    # Each combination meets those with one trait more under its own traits.
    itself = F.struct(*TRAITS)
    fewer = [F.when(F.col(c).isNotNull(), F.struct(*[none[t].alias(t) if t == c else F.col(t) for t in TRAITS])) for c in TRAITS]
    met = frequent.withColumn("place", F.explode(F.array_compact(F.array(itself, *fewer)))).withColumn("wider", F.col("place") == itself)
    own = lambda c: F.max(F.when(F.col("wider"), F.col(c))).over(Window.partitionBy("place"))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    compared = met.withColumns({"n": own("shipments"), "late": own("delayed")}).where("not wider")
    return compared.groupBy(*TRAITS, "shipments", "delayed").agg(F.min(exact("delayed", "n") > exact("late", "shipments")).alias("higher")).where(
        "higher"
    ).select(*TRAITS, "shipments", "delayed", (100 * F.col("delayed").cast("double") / F.col("shipments")).alias("delay_rate_pct"))


def supplier_delays_against_expected(shipments: DataFrame) -> DataFrame:
    """Per supplier, its delays and those expected of other suppliers on the same routes under the same conditions.

    Shipments are comparable if route, weather, port congestion and demand spike are the same, unknown
    flags included. A supplier's own labels never count towards its expectation. Shipments that no other
    supplier has a match for aren't judged. Rows without a supplier, route or label are left out.
    """
    place = ["route_id", "weather_risk", "port_congestion", "demand_spike"]
    rows = shipments.where("supplier_id is not null and route_id is not null and is_delayed is not null")
    # An unknown flag becomes a value of its own, so that it finds its equals in a plain join.
    rows = rows.withColumns({c: F.coalesce(c, F.lit(-1)) for c in place[1:]})
    own = rows.groupBy("supplier_id", *place).agg(F.count(F.lit(1)).alias("n"), F.sum("is_delayed").alias("late"))
    everyone = own.groupBy(*place).agg(F.sum("n").alias("all_n"), F.sum("late").alias("all_late"))
    judged = own.join(everyone, place).where("all_n > n")
    expected = F.col("n") * (F.col("all_late") - F.col("late")).cast("double") / (F.col("all_n") - F.col("n"))
    sums = judged.groupBy("supplier_id").agg(
        F.sum("n").alias("judged_shipments"), F.sum("late").alias("delayed"), F.sum(expected).alias("expected_delayed")
    )
    return sums.withColumn("delay_ratio", F.try_divide(F.col("delayed").cast("double"), F.col("expected_delayed")))


SUPPLIER_DELAYS_AGAINST_EXPECTED_SQL = """
WITH own AS (
  SELECT supplier_id, route_id, weather_risk, port_congestion, demand_spike, count(*) AS n, sum(is_delayed) AS late
  FROM shipments WHERE supplier_id IS NOT NULL AND route_id IS NOT NULL AND is_delayed IS NOT NULL
  GROUP BY ALL
),
others AS (
  SELECT supplier_id, n, late,
         sum(n) OVER place - n AS other_n, sum(late) OVER place - late AS other_late
  FROM own WINDOW place AS (PARTITION BY route_id, weather_risk, port_congestion, demand_spike)
)
SELECT supplier_id, CAST(sum(n) AS BIGINT) AS judged_shipments, CAST(sum(late) AS BIGINT) AS delayed,
       sum(n * other_late::DOUBLE / other_n) AS expected_delayed,
       sum(late)::DOUBLE / nullif(sum(n * other_late::DOUBLE / other_n), 0) AS delay_ratio
FROM others WHERE other_n > 0 GROUP BY supplier_id
"""

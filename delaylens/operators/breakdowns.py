"""Further delay breakdowns: per supplier or mode over time, per segment, per factor mix,
holding cost and delay-length distribution.

Rates here are exact and rounded half away from zero, like the SQL reports. Reports on raw
shipments count every row, repeats included; segment reports on supplier attributes read
the joined shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.expressions import delay_rate_pct_exact, half_up_ratio, month_label
from delaylens.operators.exploration import supplier_rollup
from delaylens.operators.reports import rolling_mean_rate
from delaylens.sources.tables import RISK_FLAGS


def _monthly_by(shipments: DataFrame, key: str, window: int) -> DataFrame:
    g = shipments.groupBy(key, month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("is_delayed").alias("delayed"),
    )
    return g.select(
        key, "month", "total_shipments", "delayed",
        delay_rate_pct_exact("delayed", "total_shipments").alias("delay_rate_pct"),
        rolling_mean_rate([key], F.col("month"), window).alias("rolling_3m_delay_rate"),
    ).orderBy(F.col(key).asc_nulls_last(), "month")


def supplier_monthly_trend(shipments: DataFrame, window: int = 3) -> DataFrame:
    """Per (supplier_id, month): rows, delays, exact delay percent and the rolling mean of
    the monthly rates over this and the two preceding months present for the supplier.
    The window is partitioned by supplier over monthly rows, so a large supplier costs one
    row per month, not one per shipment."""
    rows = shipments.where(F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull())
    return _monthly_by(rows, "supplier_id", window)


SUPPLIER_MONTHLY_TREND_SQL = """
WITH m AS (
  SELECT supplier_id, strftime(order_date, '%Y-%m') AS month, COUNT(*) AS t, SUM(is_delayed) AS d
  FROM shipments WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT *, LAG(d, 1) OVER o AS d1, LAG(t, 1) OVER o AS t1, LAG(d, 2) OVER o AS d2, LAG(t, 2) OVER o AS t2
  FROM m WINDOW o AS (PARTITION BY supplier_id ORDER BY month)
), f AS (
  SELECT *,
    (CASE WHEN d IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN d1 IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN d2 IS NOT NULL THEN 1 ELSE 0 END) AS k,
    CAST(coalesce(d, 0) AS HUGEINT) * CASE WHEN d1 IS NOT NULL THEN t1 ELSE 1 END * CASE WHEN d2 IS NOT NULL THEN t2 ELSE 1 END
      + CAST(coalesce(d1, 0) AS HUGEINT) * CASE WHEN d IS NOT NULL THEN t ELSE 1 END * CASE WHEN d2 IS NOT NULL THEN t2 ELSE 1 END
      + CAST(coalesce(d2, 0) AS HUGEINT) * CASE WHEN d IS NOT NULL THEN t ELSE 1 END * CASE WHEN d1 IS NOT NULL THEN t1 ELSE 1 END
      AS num,
    CAST(CASE WHEN d IS NOT NULL THEN t ELSE 1 END AS HUGEINT) * CASE WHEN d1 IS NOT NULL THEN t1 ELSE 1 END
      * CASE WHEN d2 IS NOT NULL THEN t2 ELSE 1 END AS den
  FROM w
)
SELECT supplier_id, month, CAST(t AS BIGINT) AS total_shipments, CAST(d AS BIGINT) AS delayed,
       CAST((2000 * d + t) // (2 * t) / 10.0 AS DOUBLE) AS delay_rate_pct,
       CAST(CASE WHEN k > 0 THEN (2000 * num + den * k) // (2 * den * k) / 10.0 END AS DOUBLE)
           AS rolling_3m_delay_rate
FROM f ORDER BY supplier_id, month
"""


def mode_monthly_trend(shipments: DataFrame, window: int = 3) -> DataFrame:
    """Per (recorded transport_mode, month), null mode a group of its own: rows, delays,
    exact delay percent and the rolling three-row mean of the monthly rates."""
    return _monthly_by(shipments.where(F.col("order_date").isNotNull()), "transport_mode", window)


MODE_MONTHLY_TREND_SQL = """
WITH m AS (
  SELECT transport_mode, strftime(order_date, '%Y-%m') AS month, COUNT(*) AS t, SUM(is_delayed) AS d
  FROM shipments WHERE order_date IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT *, LAG(d, 1) OVER o AS d1, LAG(t, 1) OVER o AS t1, LAG(d, 2) OVER o AS d2, LAG(t, 2) OVER o AS t2
  FROM m WINDOW o AS (PARTITION BY transport_mode ORDER BY month)
), f AS (
  SELECT *,
    (CASE WHEN d IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN d1 IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN d2 IS NOT NULL THEN 1 ELSE 0 END) AS k,
    CAST(coalesce(d, 0) AS HUGEINT) * CASE WHEN d1 IS NOT NULL THEN t1 ELSE 1 END * CASE WHEN d2 IS NOT NULL THEN t2 ELSE 1 END
      + CAST(coalesce(d1, 0) AS HUGEINT) * CASE WHEN d IS NOT NULL THEN t ELSE 1 END * CASE WHEN d2 IS NOT NULL THEN t2 ELSE 1 END
      + CAST(coalesce(d2, 0) AS HUGEINT) * CASE WHEN d IS NOT NULL THEN t ELSE 1 END * CASE WHEN d1 IS NOT NULL THEN t1 ELSE 1 END
      AS num,
    CAST(CASE WHEN d IS NOT NULL THEN t ELSE 1 END AS HUGEINT) * CASE WHEN d1 IS NOT NULL THEN t1 ELSE 1 END
      * CASE WHEN d2 IS NOT NULL THEN t2 ELSE 1 END AS den
  FROM w
)
SELECT transport_mode, month, CAST(t AS BIGINT) AS total_shipments, CAST(d AS BIGINT) AS delayed,
       CAST((2000 * d + t) // (2 * t) / 10.0 AS DOUBLE) AS delay_rate_pct,
       CAST(CASE WHEN k > 0 THEN (2000 * num + den * k) // (2 * den * k) / 10.0 END AS DOUBLE)
           AS rolling_3m_delay_rate
FROM f ORDER BY transport_mode NULLS LAST, month
"""


def country_tier_delay_rates(shipments: DataFrame, suppliers: DataFrame, routes: DataFrame) -> DataFrame:
    """Per supplier (country, tier) of the joined rows, nulls as groups: rows, delays, exact
    delay percent and order value of late rows. Shipments are summed per supplier first."""
    g = supplier_rollup(shipments, suppliers, routes, ["country", "tier"]).select(
        "country", "tier",
        F.col("_rows").cast("bigint").alias("total_shipments"),
        F.col("_late").cast("bigint").alias("delayed"),
        F.col("_late_value").alias("value_at_risk"),
    )
    return g.select(
        "country", "tier", "total_shipments", "delayed",
        delay_rate_pct_exact("delayed", "total_shipments").alias("delay_rate_pct"),
        F.col("value_at_risk").cast("decimal(22,2)").alias("value_at_risk"),
    ).orderBy(F.col("country").asc_nulls_last(), F.col("tier").asc_nulls_last())


COUNTRY_TIER_DELAY_RATES_SQL = """
SELECT su.country, su.tier, CAST(COUNT(*) AS BIGINT) AS total_shipments,
       CAST(SUM(sh.is_delayed) AS BIGINT) AS delayed,
       CAST((2000 * SUM(sh.is_delayed) + COUNT(*)) // (2 * COUNT(*)) / 10.0 AS DOUBLE) AS delay_rate_pct,
       CAST(SUM(CASE WHEN sh.is_delayed = 1 THEN sh.order_value END) AS DECIMAL(22,2)) AS value_at_risk
FROM shipments sh
JOIN suppliers su ON sh.supplier_id = su.supplier_id
JOIN routes r ON sh.route_id = r.route_id
GROUP BY su.country, su.tier
ORDER BY su.country NULLS LAST, su.tier NULLS LAST
"""


def category_mode_delay_rates(shipments: DataFrame) -> DataFrame:
    """Per (product_category, transport_mode) exactly as recorded: rows, delays, exact delay
    percent and mean delay days."""
    g = shipments.groupBy("product_category", "transport_mode").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("is_delayed").alias("delayed"),
        F.sum("delay_days").alias("_dd_sum"),
        F.count("delay_days").alias("_dd_n"),
    )
    return g.select(
        "product_category", "transport_mode", "total", "delayed",
        delay_rate_pct_exact("delayed", "total").alias("delay_rate_pct"),
        half_up_ratio("_dd_sum", "_dd_n").alias("avg_delay_days"),
    ).orderBy(F.col("product_category").asc_nulls_last(), F.col("transport_mode").asc_nulls_last())


CATEGORY_MODE_DELAY_RATES_SQL = """
SELECT product_category, transport_mode, CAST(COUNT(*) AS BIGINT) AS total,
       CAST(SUM(is_delayed) AS BIGINT) AS delayed,
       CAST((2000 * SUM(is_delayed) + COUNT(*)) // (2 * COUNT(*)) / 10.0 AS DOUBLE) AS delay_rate_pct,
       CAST(CASE WHEN COUNT(delay_days) > 0 THEN sign(SUM(delay_days))
           * ((20 * abs(SUM(delay_days)) + COUNT(delay_days)) // (2 * COUNT(delay_days))) / 10.0 END AS DOUBLE)
           AS avg_delay_days
FROM shipments GROUP BY ALL ORDER BY product_category NULLS LAST, transport_mode NULLS LAST
"""


def factor_combination_rates(shipments: DataFrame) -> DataFrame:
    """Per observed combination of the four risk flags (0, 1 or null each): how many are
    set, rows, delays and exact delay percent."""
    g = shipments.groupBy(*RISK_FLAGS).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("is_delayed").alias("delayed"),
    )
    n_factors = sum(F.when(F.col(f) == 1, 1).otherwise(0) for f in RISK_FLAGS)
    return g.select(
        *RISK_FLAGS, n_factors.cast("int").alias("n_factors"), "shipments", "delayed",
        delay_rate_pct_exact("delayed", "shipments").alias("delay_rate_pct"),
    ).orderBy(*[F.col(f).asc_nulls_last() for f in RISK_FLAGS])


FACTOR_COMBINATION_RATES_SQL = """
SELECT weather_risk, port_congestion, supplier_issue, demand_spike,
       CAST((CASE WHEN weather_risk = 1 THEN 1 ELSE 0 END) + (CASE WHEN port_congestion = 1 THEN 1 ELSE 0 END)
          + (CASE WHEN supplier_issue = 1 THEN 1 ELSE 0 END) + (CASE WHEN demand_spike = 1 THEN 1 ELSE 0 END)
          AS INTEGER) AS n_factors,
       CAST(COUNT(*) AS BIGINT) AS shipments, CAST(SUM(is_delayed) AS BIGINT) AS delayed,
       CAST((2000 * SUM(is_delayed) + COUNT(*)) // (2 * COUNT(*)) / 10.0 AS DOUBLE) AS delay_rate_pct
FROM shipments GROUP BY weather_risk, port_congestion, supplier_issue, demand_spike
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST
"""


def holding_cost_by_supplier(shipments: DataFrame, cost_per_day: int = 50) -> DataFrame:
    """Per supplier_id as recorded (null and unknown ids kept): rows, late rows, exact order
    value of late rows and holding cost of their delay days at ``cost_per_day``."""
    late = F.col("is_delayed") == 1
    g = shipments.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count(F.when(late, 1)).alias("delayed_count"),
        F.sum(F.when(late, F.col("order_value"))).cast("decimal(22,2)").alias("delayed_order_value"),
        F.sum(F.when(late, F.col("delay_days").cast("bigint") * cost_per_day)).alias("est_holding_cost"),
    )
    return g.orderBy(F.col("supplier_id").asc_nulls_last())


HOLDING_COST_BY_SUPPLIER_SQL = """
SELECT supplier_id, CAST(COUNT(*) AS BIGINT) AS total_shipments,
       CAST(COUNT(CASE WHEN is_delayed = 1 THEN 1 END) AS BIGINT) AS delayed_count,
       CAST(SUM(CASE WHEN is_delayed = 1 THEN order_value END) AS DECIMAL(22,2)) AS delayed_order_value,
       CAST(SUM(CASE WHEN is_delayed = 1 THEN delay_days * 50 END) AS BIGINT) AS est_holding_cost
FROM shipments GROUP BY supplier_id ORDER BY supplier_id NULLS LAST
"""


def value_at_risk_by_month(shipments: DataFrame, cost_per_day: int = 50) -> DataFrame:
    """Per yyyy-MM order month (null dates one null month): late rows, their order value,
    their delay days and the holding cost at ``cost_per_day``."""
    late = F.col("is_delayed") == 1
    g = shipments.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.when(late, 1)).alias("delayed_count"),
        F.sum(F.when(late, F.col("order_value"))).cast("decimal(22,2)").alias("value_at_risk"),
        F.sum(F.when(late, F.col("delay_days").cast("bigint"))).alias("delay_days_total"),
    )
    return g.select(
        "month", "delayed_count", "value_at_risk", "delay_days_total",
        (F.col("delay_days_total") * cost_per_day).alias("est_holding_cost"),
    ).orderBy(F.col("month").asc_nulls_last())


VALUE_AT_RISK_BY_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(COUNT(CASE WHEN is_delayed = 1 THEN 1 END) AS BIGINT) AS delayed_count,
       CAST(SUM(CASE WHEN is_delayed = 1 THEN order_value END) AS DECIMAL(22,2)) AS value_at_risk,
       CAST(SUM(CASE WHEN is_delayed = 1 THEN delay_days END) AS BIGINT) AS delay_days_total,
       CAST(50 * SUM(CASE WHEN is_delayed = 1 THEN delay_days END) AS BIGINT) AS est_holding_cost
FROM shipments GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def delay_days_histogram(shipments: DataFrame) -> DataFrame:
    """Among late rows, how many have each delay_days value (null its own row), the share of
    all late rows, and the cumulative share over ascending non-null values.

    The running total runs over the distinct delay lengths only, which are few."""
    late = shipments.where(F.col("is_delayed") == 1)
    g = late.groupBy("delay_days").agg(F.count(F.lit(1)).alias("shipments"))
    total = F.sum("shipments").over(Window.partitionBy())
    running = F.sum(F.when(F.col("delay_days").isNotNull(), F.col("shipments"))).over(
        Window.orderBy(F.col("delay_days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return g.select(
        "delay_days", "shipments",
        (F.col("shipments") / total).alias("share"),
        F.when(F.col("delay_days").isNotNull(), running / total).alias("cumulative_share"),
    ).orderBy(F.col("delay_days").asc_nulls_last())


DELAY_DAYS_HISTOGRAM_SQL = """
WITH g AS (SELECT delay_days, COUNT(*) AS n FROM shipments WHERE is_delayed = 1 GROUP BY delay_days)
SELECT delay_days, CAST(n AS BIGINT) AS shipments, CAST(n AS DOUBLE) / SUM(n) OVER () AS share,
       CASE WHEN delay_days IS NOT NULL THEN
         CAST(SUM(CASE WHEN delay_days IS NOT NULL THEN n END) OVER (ORDER BY delay_days NULLS LAST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / SUM(n) OVER () END AS cumulative_share
FROM g ORDER BY delay_days NULLS LAST
"""


def reliability_band_delay_rates(shipments: DataFrame, suppliers: DataFrame, routes: DataFrame) -> DataFrame:
    """Per band of supplier reliability ('0.40-0.49' style, null scores one null band):
    distinct suppliers, rows, delays and exact delay percent of the joined rows.
    Shipments are summed per supplier first; bands are formed on supplier rows."""
    lo = F.floor(F.col("reliability_score") * 10) / 10
    band = F.when(
        F.col("reliability_score").isNotNull(),
        F.concat(
            lo.cast("decimal(4,2)").cast("string"), F.lit("-"),
            (lo + F.lit(0.09)).cast("decimal(4,2)").cast("string"),
        ),
    )
    banded = suppliers.select("supplier_id", band.alias("band"))
    g = supplier_rollup(shipments, banded, routes, ["band"]).select(
        "band", F.col("_suppliers").alias("suppliers"),
        F.col("_rows").cast("bigint").alias("total_shipments"),
        F.col("_late").cast("bigint").alias("delayed"),
    )
    return g.select(
        "band", "suppliers", "total_shipments", "delayed",
        delay_rate_pct_exact("delayed", "total_shipments").alias("delay_rate_pct"),
    ).orderBy(F.col("band").asc_nulls_last())


RELIABILITY_BAND_DELAY_RATES_SQL = """
WITH en AS (
  SELECT sh.*, su.reliability_score FROM shipments sh
  JOIN suppliers su ON sh.supplier_id = su.supplier_id
  JOIN routes r ON sh.route_id = r.route_id
), b AS (
  SELECT *, CASE WHEN reliability_score IS NOT NULL THEN
      printf('%.2f-%.2f', CAST(floor(reliability_score * 10) / 10 AS DECIMAL(4,2)),
             CAST(floor(reliability_score * 10) / 10 + 0.09 AS DECIMAL(4,2))) END AS band
  FROM en
)
SELECT band, CAST(COUNT(DISTINCT supplier_id) AS BIGINT) AS suppliers, CAST(COUNT(*) AS BIGINT) AS total_shipments,
       CAST(SUM(is_delayed) AS BIGINT) AS delayed,
       CAST((2000 * SUM(is_delayed) + COUNT(*)) // (2 * COUNT(*)) / 10.0 AS DOUBLE) AS delay_rate_pct
FROM b GROUP BY band ORDER BY band NULLS LAST
"""


def supplier_delay_drift(shipments: DataFrame, months: int = 3) -> DataFrame:
    """Per supplier: delay rate over the last ``months`` calendar months of the data and
    over the ``months`` before, and the change in points, to rank suppliers that are
    slipping.

    The windows end at the latest order month in the table. Rates are exact and rounded
    half away from zero; the change is taken on the exact rates. Suppliers with no rows in
    either window are absent; a side without rows has null rate and change.
    """
    idx = F.year("order_date") * 12 + F.month("order_date") - 1
    dated = shipments.where(F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull()).withColumn("_m", idx)
    latest = dated.agg(F.max("_m").alias("_last"))
    recent = F.col("_m") > F.col("_last") - months
    prior = (F.col("_m") <= F.col("_last") - months) & (F.col("_m") > F.col("_last") - 2 * months)
    windowed = dated.crossJoin(F.broadcast(latest)).where(F.col("_m") > F.col("_last") - 2 * months)
    g = windowed.groupBy("supplier_id").agg(
        F.count(F.when(recent, 1)).alias("recent_shipments"),
        F.sum(F.when(recent, F.col("is_delayed"))).alias("recent_delayed"),
        F.count(F.when(prior, 1)).alias("prior_shipments"),
        F.sum(F.when(prior, F.col("is_delayed"))).alias("prior_delayed"),
    )
    # Products of two counts pass the range of a bigint for suppliers with billions of shipments.
    late, rows, late_before, rows_before = (
        F.col(c).cast("decimal(18,0)") for c in ("recent_delayed", "recent_shipments", "prior_delayed", "prior_shipments")
    )
    diff_num = late * rows_before - late_before * rows
    diff_den = rows * rows_before
    return g.select(
        "supplier_id", "recent_shipments", "recent_delayed",
        delay_rate_pct_exact("recent_delayed", "recent_shipments").alias("recent_delay_rate_pct"),
        "prior_shipments", "prior_delayed",
        delay_rate_pct_exact("prior_delayed", "prior_shipments").alias("prior_delay_rate_pct"),
        half_up_ratio(diff_num, diff_den, digits=1, scale=100).alias("drift_pp"),
    ).orderBy(F.col("drift_pp").desc_nulls_last(), "supplier_id")


SUPPLIER_DELAY_DRIFT_SQL = """
WITH d AS (
  SELECT *, year(order_date) * 12 + month(order_date) - 1 AS m FROM shipments
  WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL
), l AS (SELECT max(m) AS last FROM d),
g AS (
  SELECT supplier_id,
         COUNT(CASE WHEN m > last - 3 THEN 1 END) AS rn, SUM(CASE WHEN m > last - 3 THEN is_delayed END) AS rd,
         COUNT(CASE WHEN m <= last - 3 AND m > last - 6 THEN 1 END) AS pn,
         SUM(CASE WHEN m <= last - 3 AND m > last - 6 THEN is_delayed END) AS pd
  FROM d, l WHERE m > last - 6 GROUP BY supplier_id
)
SELECT supplier_id, CAST(rn AS BIGINT) AS recent_shipments, CAST(rd AS BIGINT) AS recent_delayed,
       CAST(CASE WHEN rn > 0 THEN (2000 * rd + rn) // (2 * rn) / 10.0 END AS DOUBLE) AS recent_delay_rate_pct,
       CAST(pn AS BIGINT) AS prior_shipments, CAST(pd AS BIGINT) AS prior_delayed,
       CAST(CASE WHEN pn > 0 THEN (2000 * pd + pn) // (2 * pn) / 10.0 END AS DOUBLE) AS prior_delay_rate_pct,
       CAST(CASE WHEN rn > 0 AND pn > 0 THEN
         sign(rd * pn - pd * rn) * ((2000 * abs(CAST(rd AS HUGEINT) * pn - CAST(pd AS HUGEINT) * rn) + rn * pn)
         // (2 * rn * pn)) / 10.0 END AS DOUBLE) AS drift_pp
FROM g ORDER BY drift_pp DESC NULLS LAST, supplier_id
"""

"""Model features of a shipment: category codes, calendar parts, value density, slack.

All derivations are column expressions on the joined shipments. Category codes come from
MLlib ``StringIndexer`` models, so the vocabularies fitted on training rows are saved with
the classifier and reused unchanged when open shipments are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Coded column -> source column.
CATEGORY_CODES = {
    "transport_enc": "transport_mode",
    "tier_enc": "tier",
    "country_enc": "country",
    "category_enc": "product_category",
}

# The 19 model features, in matrix order.
FEATURES = [
    "reliability_score", "country_enc", "tier_enc", "distance_km", "transport_enc",
    "category_enc", "weight_kg", "order_value", "value_per_kg", "expected_days",
    "days_buffer", "weather_risk", "port_congestion", "supplier_issue", "demand_spike",
    "month", "quarter", "day_of_week", "is_peak_season",
]

PEAK_MONTHS = (10, 11, 12)
MIN_WEIGHT_KG = 0.1


def category_encoder() -> Pipeline:
    """One indexer over the four columns, coding values 0..k-1 in sorted order; null and
    unseen values get k. All four vocabularies are fitted in a single pass."""
    return Pipeline(stages=[
        StringIndexer(
            inputCols=list(CATEGORY_CODES.values()), outputCols=[f"_{c}" for c in CATEGORY_CODES],
            stringOrderType="alphabetAsc", handleInvalid="keep",
        )
    ])


def apply_encoder(df: DataFrame, encoder: PipelineModel) -> DataFrame:
    """Add the four integer code columns using a fitted ``category_encoder``."""
    coded = encoder.transform(df)
    for code in CATEGORY_CODES:
        coded = coded.withColumn(code, F.col(f"_{code}").cast("int")).drop(f"_{code}")
    return coded


def encode_categories(enriched: DataFrame) -> DataFrame:
    """Codes for transport mode, tier, country and product category, fitted on all rows."""
    encoder = category_encoder().fit(enriched)
    coded = apply_encoder(enriched, encoder)
    return coded.select(
        "shipment_id", "transport_mode", "transport_enc", "tier", "tier_enc",
        "country", "country_enc", "product_category", "category_enc",
    )


def calendar_columns(order_date: str = "order_date") -> dict:
    """Month, quarter, weekday (Monday 0) and peak-season flag (0 when the date is null)."""
    d = F.col(order_date)
    return {
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": F.weekday(d),
        "is_peak_season": F.coalesce(F.month(d).isin(*PEAK_MONTHS), F.lit(False)).cast("int"),
    }


def calendar_features(shipments: DataFrame) -> DataFrame:
    """Per shipment row: order date parts and peak-season flag."""
    return shipments.select("shipment_id", "order_date", *[c.alias(n) for n, c in calendar_columns().items()])


def value_per_kg_column() -> F.Column:
    """order_value / max(weight_kg, 0.1) as a double; a null input stays null."""
    w = F.col("weight_kg").cast("double")
    floored = F.when(w < MIN_WEIGHT_KG, F.lit(MIN_WEIGHT_KG)).otherwise(w)
    return F.col("order_value").cast("double") / floored


def value_per_kg(shipments: DataFrame) -> DataFrame:
    """Per shipment row: order value per kilogram with the weight floored at 0.1 kg."""
    return shipments.select("shipment_id", "order_value", "weight_kg", value_per_kg_column().alias("value_per_kg"))


def days_buffer(enriched: DataFrame) -> DataFrame:
    """Per joined row: promised transit days minus the route's scheduled days."""
    return enriched.select(
        "shipment_id", "expected_days", "avg_days",
        (F.col("expected_days") - F.col("avg_days")).alias("days_buffer"),
    )


def with_derived(enriched: DataFrame) -> DataFrame:
    """Joined rows plus calendar parts, value per kg and days buffer."""
    return enriched.withColumns({
        **calendar_columns(),
        "value_per_kg": value_per_kg_column(),
        "days_buffer": F.col("expected_days") - F.col("avg_days"),
    })


def feature_columns(df: DataFrame, encoder: PipelineModel) -> DataFrame:
    """``df`` (joined rows) with the 19 features as doubles, nulls and NaN set to 0."""
    coded = apply_encoder(with_derived(df), encoder)
    cols = {}
    for f in FEATURES:
        x = F.col(f).cast("double")
        cols[f] = F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)
    return coded.withColumns(cols)


def modelling_rows(enriched: DataFrame) -> DataFrame:
    """Joined rows with a known delay label."""
    return enriched.where(F.col("is_delayed").isNotNull())


def feature_matrix(enriched: DataFrame, encoder: PipelineModel | None = None) -> DataFrame:
    """Per modelling row: shipment_id, the 19 features as an array and the label.

    Codes are fitted on the modelling rows unless a fitted ``encoder`` is given."""
    rows = modelling_rows(enriched)
    encoder = encoder or category_encoder().fit(rows)
    feats = feature_columns(rows, encoder)
    return feats.select(
        "shipment_id", F.array(*[F.col(f) for f in FEATURES]).alias("features"),
        F.col("is_delayed").alias("label"),
    )


ENCODE_CATEGORIES_SQL = """
WITH en AS (
  SELECT sh.shipment_id, sh.transport_mode, su.tier, su.country, sh.product_category
  FROM shipments sh
  JOIN suppliers su ON sh.supplier_id = su.supplier_id
  JOIN routes r ON sh.route_id = r.route_id
),
tm AS (SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT transport_mode AS v FROM en WHERE transport_mode IS NOT NULL)),
ti AS (SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT tier AS v FROM en WHERE tier IS NOT NULL)),
co AS (SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT country AS v FROM en WHERE country IS NOT NULL)),
ca AS (SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT product_category AS v FROM en WHERE product_category IS NOT NULL))
SELECT en.shipment_id,
       en.transport_mode, coalesce(tm.c, CAST((SELECT COUNT(*) FROM tm) AS INTEGER)) AS transport_enc,
       en.tier, coalesce(ti.c, CAST((SELECT COUNT(*) FROM ti) AS INTEGER)) AS tier_enc,
       en.country, coalesce(co.c, CAST((SELECT COUNT(*) FROM co) AS INTEGER)) AS country_enc,
       en.product_category, coalesce(ca.c, CAST((SELECT COUNT(*) FROM ca) AS INTEGER)) AS category_enc
FROM en
LEFT JOIN tm ON en.transport_mode = tm.v
LEFT JOIN ti ON en.tier = ti.v
LEFT JOIN co ON en.country = co.v
LEFT JOIN ca ON en.product_category = ca.v
"""

CALENDAR_FEATURES_SQL = """
SELECT shipment_id, order_date, CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
       CAST(coalesce(month(order_date) IN (10, 11, 12), FALSE) AS INTEGER) AS is_peak_season
FROM shipments
"""

VALUE_PER_KG_SQL = """
SELECT shipment_id, order_value, weight_kg,
       CAST(order_value AS DOUBLE) / CASE WHEN CAST(weight_kg AS DOUBLE) < 0.1 THEN 0.1 ELSE CAST(weight_kg AS DOUBLE) END
           AS value_per_kg
FROM shipments
"""

DAYS_BUFFER_SQL = """
SELECT sh.shipment_id, sh.expected_days, r.avg_days, sh.expected_days - r.avg_days AS days_buffer
FROM shipments sh
JOIN suppliers su ON sh.supplier_id = su.supplier_id
JOIN routes r ON sh.route_id = r.route_id
"""

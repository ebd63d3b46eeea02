"""Declared schemas of the four input tables and typed readers for them.

Keys are 64-bit integers. Money is exact decimal, flags and labels are 0/1 integers (they
are summed), and dates are calendar dates. Text limits are the lengths the source schema
declares; they are checked by the loaders, never enforced by truncation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUPPLIERS = (
    "supplier_id bigint, supplier_name string, country string, "
    "reliability_score decimal(4,2), avg_lead_days int, category string, tier string"
)

ROUTES = (
    "route_id bigint, origin_city string, dest_city string, distance_km int, "
    "transport_mode string, avg_days int, toll_cost int"
)

SHIPMENTS = (
    "shipment_id bigint, order_date date, supplier_id bigint, route_id bigint, "
    "product_category string, order_value decimal(12,2), weight_kg decimal(10,1), "
    "expected_days int, actual_days int, delay_days int, is_delayed int, "
    "weather_risk int, port_congestion int, supplier_issue int, demand_spike int, "
    "transport_mode string"
)

PENDING_SHIPMENTS = (
    "shipment_id bigint, order_date date, supplier_id bigint, route_id bigint, "
    "product_category string, order_value decimal(12,2), weight_kg decimal(10,1), "
    "expected_days int, weather_risk int, port_congestion int, supplier_issue int, "
    "demand_spike int, transport_mode string"
)

SCHEMAS = {
    "suppliers": SUPPLIERS,
    "routes": ROUTES,
    "shipments": SHIPMENTS,
    "pending_shipments": PENDING_SHIPMENTS,
}

# Declared VARCHAR lengths of the source schema, in Unicode characters.
TEXT_LIMITS = {
    "suppliers": {"supplier_name": 30, "country": 20, "category": 30, "tier": 10},
    "routes": {"origin_city": 30, "dest_city": 30, "transport_mode": 10},
    "shipments": {"product_category": 30, "transport_mode": 10},
    "pending_shipments": {"product_category": 30, "transport_mode": 10},
}

# Primary key of each table.
KEYS = {
    "suppliers": "supplier_id",
    "routes": "route_id",
    "shipments": "shipment_id",
    "pending_shipments": "shipment_id",
}

# The four 0/1 risk flags, in report order.
RISK_FLAGS = ["weather_risk", "port_congestion", "supplier_issue", "demand_spike"]


def column_names(table: str) -> list[str]:
    """Column names of ``table`` in declared order."""
    return [m.group(1) for m in re.finditer(r"(?:^|,)\s*(\w+)\s+[a-z]", SCHEMAS[table])]


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headered CSV file or folder of ``table`` with its declared schema.

    Parsing fails on a malformed row instead of silently nulling it, and the header must
    name the declared columns. White space is kept; an empty field is null and a quoted
    empty field is the empty string.
    """
    df = (
        spark.read.schema(SCHEMAS[table])
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})


# Stand-in for a quoted empty field while parsing, told apart from an unquoted (null) one.
_EMPTY_MARK = "\u0000"


def load_tables(spark: SparkSession, tables_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from one folder, in the order given."""
    return [read_table(spark, tables_dir, t) for t in tables]

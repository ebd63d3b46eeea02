"""Data-quality checks on the raw tables: declared constraints, orphans, repeated ids,
mode mismatches and column completeness.

The source schema declares primary keys, foreign keys and VARCHAR lengths but the raw files
do not honour them. These operators count or list the breaches instead of failing a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.sources.tables import KEYS, TEXT_LIMITS, column_names


def _too_long(col: str, limit: int):
    return F.length(F.col(col)) > limit


def _key_checks(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(null-key count, repeated-key row count) of ``table``'s primary key."""
    key = KEYS[table]
    nulls = df.agg(F.count(F.when(F.col(key).isNull(), 1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"{key}_not_null").alias("constraint_name"), "violations"
    )
    repeated = (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("violations"))
        .select(F.lit(table).alias("table_name"), F.lit(f"{key}_unique").alias("constraint_name"), "violations")
    )
    return nulls, repeated


def _length_checks(df: DataFrame, table: str, extra: dict | None = None) -> DataFrame:
    aggs = [F.count(F.when(_too_long(c, n), 1)).alias(f"{c}_length") for c, n in TEXT_LIMITS[table].items()]
    for name, cond in (extra or {}).items():
        aggs.append(F.count(F.when(cond, 1)).alias(name))
    names = [a for a in [f"{c}_length" for c in TEXT_LIMITS[table]]] + list((extra or {}).keys())
    wide = df.agg(*aggs)
    args = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"'{table}' AS table_name", f"stack({len(names)}, {args}) AS (constraint_name, violations)")


def _known(dim: DataFrame, key: str, flag: str) -> DataFrame:
    ids = dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))
    return ids


def _with_reference_flags(shipments: DataFrame, suppliers: DataFrame, routes: DataFrame) -> DataFrame:
    """Shipments with ``_su_known`` and ``_rt_known`` (null when the id is unknown)."""
    return shipments.join(_known(suppliers, "supplier_id", "_su_known"), "supplier_id", "left").join(
        _known(routes, "route_id", "_rt_known"), "route_id", "left"
    )


def constraint_violations(shipments: DataFrame, suppliers: DataFrame, routes: DataFrame) -> DataFrame:
    """17 rows (table_name, constraint_name, violations), zeros included: null and repeated
    keys, unknown foreign keys and over-long text of the three tables."""
    parts = []
    for table, df in (("suppliers", suppliers), ("routes", routes)):
        nulls, repeated = _key_checks(df, table)
        parts += [nulls, repeated, _length_checks(df, table)]
    flagged = _with_reference_flags(shipments, suppliers, routes)
    nulls, repeated = _key_checks(shipments, "shipments")
    fk = {
        "supplier_id_fk": F.col("supplier_id").isNotNull() & F.col("_su_known").isNull(),
        "route_id_fk": F.col("route_id").isNotNull() & F.col("_rt_known").isNull(),
    }
    parts += [nulls, repeated, _length_checks(flagged, "shipments", fk)]
    out = reduce(DataFrame.unionByName, parts)
    order = {
        "suppliers": ["supplier_id_not_null", "supplier_id_unique", "supplier_name_length", "country_length",
                      "category_length", "tier_length"],
        "routes": ["route_id_not_null", "route_id_unique", "origin_city_length", "dest_city_length",
                   "transport_mode_length"],
        "shipments": ["shipment_id_not_null", "shipment_id_unique", "supplier_id_fk", "route_id_fk",
                      "product_category_length", "transport_mode_length"],
    }
    positions = F.array(*[F.lit(f"{t}.{c}") for t, cs in order.items() for c in cs])
    return out.select("table_name", "constraint_name", F.col("violations").cast("bigint").alias("violations")).orderBy(
        F.array_position(positions, F.concat_ws(".", "table_name", "constraint_name"))
    )


CONSTRAINT_VIOLATIONS_SQL = """
WITH su_rep AS (SELECT supplier_id, COUNT(*) AS n FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY 1),
rt_rep AS (SELECT route_id, COUNT(*) AS n FROM routes WHERE route_id IS NOT NULL GROUP BY 1),
sh_rep AS (SELECT shipment_id, COUNT(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY 1),
v(table_name, constraint_name, violations, pos) AS (
  SELECT 'suppliers', 'supplier_id_not_null', (SELECT COUNT(*) FROM suppliers WHERE supplier_id IS NULL), 1
  UNION ALL SELECT 'suppliers', 'supplier_id_unique', (SELECT coalesce(SUM(n), 0) FROM su_rep WHERE n >= 2), 2
  UNION ALL SELECT 'suppliers', 'supplier_name_length', (SELECT COUNT(*) FROM suppliers WHERE length(supplier_name) > 30), 3
  UNION ALL SELECT 'suppliers', 'country_length', (SELECT COUNT(*) FROM suppliers WHERE length(country) > 20), 4
  UNION ALL SELECT 'suppliers', 'category_length', (SELECT COUNT(*) FROM suppliers WHERE length(category) > 30), 5
  UNION ALL SELECT 'suppliers', 'tier_length', (SELECT COUNT(*) FROM suppliers WHERE length(tier) > 10), 6
  UNION ALL SELECT 'routes', 'route_id_not_null', (SELECT COUNT(*) FROM routes WHERE route_id IS NULL), 7
  UNION ALL SELECT 'routes', 'route_id_unique', (SELECT coalesce(SUM(n), 0) FROM rt_rep WHERE n >= 2), 8
  UNION ALL SELECT 'routes', 'origin_city_length', (SELECT COUNT(*) FROM routes WHERE length(origin_city) > 30), 9
  UNION ALL SELECT 'routes', 'dest_city_length', (SELECT COUNT(*) FROM routes WHERE length(dest_city) > 30), 10
  UNION ALL SELECT 'routes', 'transport_mode_length', (SELECT COUNT(*) FROM routes WHERE length(transport_mode) > 10), 11
  UNION ALL SELECT 'shipments', 'shipment_id_not_null', (SELECT COUNT(*) FROM shipments WHERE shipment_id IS NULL), 12
  UNION ALL SELECT 'shipments', 'shipment_id_unique', (SELECT coalesce(SUM(n), 0) FROM sh_rep WHERE n >= 2), 13
  UNION ALL SELECT 'shipments', 'supplier_id_fk', (SELECT COUNT(*) FROM shipments sh WHERE sh.supplier_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM suppliers su WHERE su.supplier_id = sh.supplier_id)), 14
  UNION ALL SELECT 'shipments', 'route_id_fk', (SELECT COUNT(*) FROM shipments sh WHERE sh.route_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = sh.route_id)), 15
  UNION ALL SELECT 'shipments', 'product_category_length', (SELECT COUNT(*) FROM shipments WHERE length(product_category) > 30), 16
  UNION ALL SELECT 'shipments', 'transport_mode_length', (SELECT COUNT(*) FROM shipments WHERE length(transport_mode) > 10), 17
)
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations FROM v ORDER BY pos
"""


def orphan_shipments(shipments: DataFrame, suppliers: DataFrame, routes: DataFrame) -> DataFrame:
    """Shipment rows whose non-null supplier_id or route_id matches no dimension row, with
    which side is missing ('supplier', 'route' or 'both'). Null ids are not orphans."""
    flagged = _with_reference_flags(shipments.select("shipment_id", "supplier_id", "route_id"), suppliers, routes)
    su_missing = F.col("supplier_id").isNotNull() & F.col("_su_known").isNull()
    rt_missing = F.col("route_id").isNotNull() & F.col("_rt_known").isNull()
    missing = F.when(su_missing & rt_missing, "both").when(su_missing, "supplier").when(rt_missing, "route")
    return flagged.where(su_missing | rt_missing).select(
        "shipment_id", "supplier_id", "route_id", missing.alias("missing")
    )


ORPHAN_SHIPMENTS_SQL = """
WITH f AS (
  SELECT shipment_id, supplier_id, route_id,
         supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL) AS sm,
         route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL) AS rm
  FROM shipments
)
SELECT shipment_id, supplier_id, route_id,
       CASE WHEN sm AND rm THEN 'both' WHEN sm THEN 'supplier' ELSE 'route' END AS missing
FROM f WHERE sm OR rm
"""


def duplicate_shipment_ids(shipments: DataFrame) -> DataFrame:
    """Non-null shipment ids on two or more rows: row count, distinct rows (all 16 columns,
    null equal to null) and kind 'repeat' (all rows identical) or 'conflict'.

    Repeated ids are found from the id column alone; whole rows are compared only for those.
    """
    cols = column_names("shipments")
    known = shipments.where(F.col("shipment_id").isNotNull())
    repeated = known.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    per_row = known.join(repeated, "shipment_id", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("shipment_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("rows") >= 2)
    return per_id.select(
        "shipment_id", "rows", "distinct_rows",
        F.when(F.col("distinct_rows") == 1, "repeat").otherwise("conflict").alias("kind"),
    )


DUPLICATE_SHIPMENT_IDS_SQL = """
WITH r AS (SELECT shipment_id, COUNT(*) AS n FROM shipments WHERE shipment_id IS NOT NULL
           GROUP BY shipment_id, order_date, supplier_id, route_id, product_category, order_value, weight_kg,
           expected_days, actual_days, delay_days, is_delayed, weather_risk, port_congestion, supplier_issue,
           demand_spike, transport_mode)
SELECT shipment_id, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CASE WHEN COUNT(*) = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM r GROUP BY shipment_id HAVING SUM(n) >= 2
"""


def _squash(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def mode_mismatch_shipments(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Shipment-route pairs whose recorded and planned transport modes differ: 'missing'
    when exactly one is null, 'format' when they agree after trimming white space and
    ignoring case, else 'different'. Pairs with both null are not listed."""
    rt = routes.select("route_id", F.col("transport_mode").alias("route_mode"))
    pairs = shipments.select("shipment_id", "route_id", F.col("transport_mode").alias("shipment_mode")).join(
        rt, "route_id"
    )
    s, r = F.col("shipment_mode"), F.col("route_mode")
    differs = ~s.eqNullSafe(r)
    kind = (
        F.when(s.isNull() | r.isNull(), "missing")
        .when(_squash(s) == _squash(r), "format")
        .otherwise("different")
    )
    return pairs.where(differs).select("shipment_id", "route_id", "shipment_mode", "route_mode", kind.alias("kind"))


MODE_MISMATCH_SHIPMENTS_SQL = """
SELECT sh.shipment_id, sh.route_id, sh.transport_mode AS shipment_mode, r.transport_mode AS route_mode,
       CASE WHEN sh.transport_mode IS NULL OR r.transport_mode IS NULL THEN 'missing'
            WHEN lower(regexp_replace(sh.transport_mode, '^\\s+|\\s+$', '', 'g'))
               = lower(regexp_replace(r.transport_mode, '^\\s+|\\s+$', '', 'g')) THEN 'format'
            ELSE 'different' END AS kind
FROM shipments sh JOIN routes r ON sh.route_id = r.route_id
WHERE sh.transport_mode IS DISTINCT FROM r.transport_mode
"""


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column) of the given tables: rows, nulls (an empty string is not null)
    and null share. One aggregate pass per table."""
    parts = []
    for table, df in tables.items():
        cols = column_names(table)
        wide = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in cols],
        )
        args = ", ".join(f"'{c}', n_{c}" for c in cols)
        long = wide.selectExpr(
            f"'{table}' AS table_name", f"stack({len(cols)}, {args}) AS (column_name, nulls)", "_rows AS rows"
        )
        parts.append(long)
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"),
        F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def _profile_sql(table: str) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
        f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls FROM {table}"
        for c in column_names(table)
    )


COLUMN_NULL_PROFILE_SQL = (
    "WITH p AS (\n  "
    + "\n  UNION ALL ".join(_profile_sql(t) for t in ["shipments", "suppliers", "routes", "pending_shipments"])
    + "\n)\nSELECT table_name, column_name, rows, nulls, "
    "CASE WHEN rows > 0 THEN CAST(nulls AS DOUBLE) / rows END AS null_share FROM p"
)

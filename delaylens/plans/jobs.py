"""One job per named query: read the input tables from a folder and run the operator.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds ``shipments.parquet``,
``suppliers.parquet``, ``routes.parquet`` and ``pending_shipments.parquet``, and returns a
lazy DataFrame. Jobs that write (loads, exports, model runs) put their output under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylens.operators import breakdowns, causes, cleaning, exploration, history, joins, quality, reports, sketches
from delaylens.session import run_dir
from delaylens.sources import loading
from delaylens.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --- the core delay report set -------------------------------------------------------------

def delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return reports.delay_summary(sh)


def delay_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return reports.delay_by_mode(sh)


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    su, sh = _tables(spark, tables_dir, "suppliers", "shipments")
    return reports.supplier_scorecard(su, sh)


def root_cause_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return reports.root_cause_rates(sh)


def route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, sh = _tables(spark, tables_dir, "routes", "shipments")
    return reports.route_performance(r, sh)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return reports.monthly_trend(sh)


def category_financial_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return reports.category_financial_impact(sh)


def prediction_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return joins.prediction_input(sh, su, r)


def enrich_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return joins.enrich_shipments(sh, su, r)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return joins.enrich_shipments(sh, su, r)


# --- exploratory reports on joined shipments ---------------------------------------

def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return exploration.load_summary(sh, su, r)


def mode_delay_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.mode_delay_rates(*_tables(spark, tables_dir, "shipments", "suppliers", "routes"))


def worst_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return exploration.worst_suppliers(sh, su, r)


def supplier_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return exploration.supplier_risk(sh, su, r)


def risk_factor_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.risk_factor_lift(*_tables(spark, tables_dir, "shipments", "suppliers", "routes"))


def monthly_delay_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.monthly_delay_rates(*_tables(spark, tables_dir, "shipments", "suppliers", "routes"))


def worst_suppliers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return exploration.worst_suppliers_by_country(sh, su, r)


def risk_factor_lift_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.risk_factor_lift_by_mode(*_tables(spark, tables_dir, "shipments", "suppliers", "routes"))


# --- further breakdowns ----------------------------------------------------------------

def supplier_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return breakdowns.supplier_monthly_trend(sh)


def mode_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return breakdowns.mode_monthly_trend(sh)


def country_tier_delay_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return breakdowns.country_tier_delay_rates(sh, su, r)


def category_mode_delay_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return breakdowns.category_mode_delay_rates(sh)


def factor_combination_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return breakdowns.factor_combination_rates(sh)


def holding_cost_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return breakdowns.holding_cost_by_supplier(sh)


def value_at_risk_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return breakdowns.value_at_risk_by_month(sh)


def delay_days_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return breakdowns.delay_days_histogram(sh)


def reliability_band_delay_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return breakdowns.reliability_band_delay_rates(sh, su, r)


# --- data quality and validated loads ----------------------------------------------------

def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return quality.constraint_violations(sh, su, r)


def orphan_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = _tables(spark, tables_dir, "shipments", "suppliers", "routes")
    return quality.orphan_shipments(sh, su, r)


def duplicate_shipment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return quality.duplicate_shipment_ids(sh)


def mode_mismatch_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, r = _tables(spark, tables_dir, "shipments", "routes")
    return quality.mode_mismatch_shipments(sh, r)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["shipments", "suppliers", "routes", "pending_shipments"]
    return quality.column_null_profile(dict(zip(names, _tables(spark, tables_dir, *names))))


def load_shipment_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes typed accepted tables and a quarantine under a fresh run folder; returns the
    accepted shipments."""
    return loading.load_shipment_tables(spark, tables_dir, run_dir(spark, "load_shipment_tables")).accepted


def load_pending_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.load_pending_shipments(spark, tables_dir, run_dir(spark, "load_pending_shipments")).accepted


# --- approximate statistics --------------------------------------------------------------

def approx_delay_quantiles_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return sketches.delay_quantiles(sh, "transport_mode")


def approx_delay_quantiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return sketches.delay_quantiles(sh, "route_id")


def approx_delay_quantiles_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return sketches.delay_quantiles(sh, "supplier_id")


def approx_distinct_suppliers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return sketches.approx_distinct_suppliers_by_route(sh)


def approx_distinct_shipments_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return sketches.approx_distinct_shipments_by_supplier(sh)


# --- further domain queries --------------------------------------------------------------

def supplier_delay_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    (sh,) = _tables(spark, tables_dir, "shipments")
    return breakdowns.supplier_delay_drift(sh)


def route_overrun_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, r = _tables(spark, tables_dir, "shipments", "routes")
    return sketches.route_overrun_quantiles(sh, r)


def mode_switch_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.mode_switch_savings(*_tables(spark, tables_dir, "shipments", "routes"))


def clean_shipment_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the three tables with one spelling for each text value and without repeated rows
    under a fresh run folder; returns the shipments."""
    out = run_dir(spark, "clean_shipment_tables")
    for name in ("suppliers", "routes", "shipments"):
        (table,) = _tables(spark, tables_dir, name)
        cleaning.spelling_changes(table).write.parquet(f"{out}/spellings/{name}")
        cleaning.unified_rows(table, spark.read.parquet(f"{out}/spellings/{name}")).write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/shipments")


def delay_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the delay records that suppliers and routes of open shipments have under a fresh run folder;
    returns those of delivered shipments."""
    delivered, pending = _tables(spark, tables_dir, "shipments", "pending_shipments")
    out = run_dir(spark, "delay_history_features")
    history.delay_history_features(delivered, pending).write.parquet(f"{out}/pending_shipments")
    return history.delay_history_features(delivered, delivered)


def delay_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causes.delay_hotspots(*_tables(spark, tables_dir, "shipments", "suppliers", "routes"))


def supplier_delays_against_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causes.supplier_delays_against_expected(*_tables(spark, tables_dir, "shipments"))

"""The core delay report set as one job: typed tables, eight reports, one folder.

The three inputs are read with their declared schemas and registered as temporary views
(``shipments``, ``suppliers``, ``routes``) so analysts can query them in SQL next to the
reports. Each report is written as parquet under a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import joins, reports
from delaylens.session import run_dir
from delaylens.sources.tables import read_table

REPORTS = [
    "delay_summary", "delay_by_mode", "supplier_scorecard", "root_cause_rates",
    "route_performance", "monthly_trend", "category_financial_impact", "prediction_input",
]


def register_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Read the three tables with their declared types and register them as views."""
    tables = {t: read_table(spark, tables_dir, t) for t in ("shipments", "suppliers", "routes")}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def build_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight core delay reports, lazily."""
    sh, su, r = tables["shipments"], tables["suppliers"], tables["routes"]
    return {
        "delay_summary": reports.delay_summary(sh),
        "delay_by_mode": reports.delay_by_mode(sh),
        "supplier_scorecard": reports.supplier_scorecard(su, sh),
        "root_cause_rates": reports.root_cause_rates(sh),
        "route_performance": reports.route_performance(r, sh),
        "monthly_trend": reports.monthly_trend(sh),
        "category_financial_impact": reports.category_financial_impact(sh),
        "prediction_input": joins.prediction_input(sh, su, r),
    }


def delay_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the eight reports under a fresh run folder; one row per report with its row
    count and location."""
    out = run_dir(spark, "delay_report_suite")
    built = build_reports(register_tables(spark, tables_dir))
    rows = []
    for name in REPORTS:
        path = f"{out}/{name}"
        built[name].write.mode("overwrite").parquet(path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "report string, path string")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("report"), F.count(F.lit(1)).alias("rows"))
              .groupBy("report").agg(F.sum("rows").alias("rows")) for n, p in rows]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return listing.join(total, "report").select("report", "rows", "path")

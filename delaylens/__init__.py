"""delaylens: shipment delay analytics and delay-risk modelling on Apache Spark.

The package turns three raw tables (shipments, suppliers, routes) plus a table of open
shipments into delay reports, data-quality checks, model features, MLlib classifiers,
evaluation tables and risk scores. Every public function maps DataFrames to DataFrames;
``delaylens.plans.jobs`` wires them to table folders for batch runs, and
``delaylens.streaming`` keeps the main aggregates current over arriving files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

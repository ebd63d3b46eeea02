"""Modelling jobs: features, split, fits, evaluation, scoring and exports.

Model-dependent jobs share one ``ModelRun`` per input folder (see ``plans.modelling``):
the modelling table, vocabularies and fitted models are written once to the shared folder
and read back by later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.operators import drift, exploration, features, joins, models, risk, sampling, scoring
from delaylens.operators.ordering import numbered
from delaylens.plans.modelling import model_run
from delaylens.session import run_dir
from delaylens.sources import exports, loading
from delaylens.sources.tables import read_table


def _star(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in ("shipments", "suppliers", "routes")]


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.enrich_shipments(*_star(spark, tables_dir))


# --- features --------------------------------------------------------------------------

def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.encode_categories(_enriched(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(read_table(spark, tables_dir, "shipments"))


def value_per_kg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.value_per_kg(read_table(spark, tables_dir, "shipments"))


def days_buffer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.days_buffer(_enriched(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_matrix(_enriched(spark, tables_dir))


# --- split, folds, weights, scaling ------------------------------------------------------

def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_run(spark, tables_dir).table()


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir).select("shipment_id", "label", "is_test")


def fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir).where(~F.col("is_test")).select("shipment_id", "label", "fold")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.class_weights(_table(spark, tables_dir).where(~F.col("is_test")))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_run(spark, tables_dir).scaler_table()


# --- the classifiers -----------------------------------------------------------------------

def _test_scores(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    scored = model_run(spark, tables_dir).scored_test(name)
    return scored.select("shipment_id", "label", "delay_probability", "predicted_delay")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_scores(spark, tables_dir, "random_forest")


def gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_scores(spark, tables_dir, "gradient_boosting")


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = model_run(spark, tables_dir)
    rows = models.coefficients(run.model("logistic_regression"))
    return spark.createDataFrame(rows, "term string, coefficient double")


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_run(spark, tables_dir).cross_validate()


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_run(spark, tables_dir).compare()


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = model_run(spark, tables_dir)
    name = run.best_name()
    rows = models.feature_importance(run.model(name), name)
    return spark.createDataFrame(rows, "feature string, importance double")


def top_predictors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    imp = feature_importance(spark, tables_dir)
    order = F.array_position(F.array(*[F.lit(f) for f in features.FEATURES]), F.col("feature"))
    w = Window.orderBy(F.col("importance").desc(), order)
    top = imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    mean = F.avg("importance").over(Window.partitionBy())
    return top.select("rank", "feature", "importance", (F.col("importance") > mean).alias("above_mean")).orderBy("rank")


def score_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = model_run(spark, tables_dir).scored_test()
    return scored.select(
        "shipment_id", "supplier_id", "transport_mode", "order_value", "expected_days", "is_delayed",
        "delay_days", "delay_probability", "predicted_delay",
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = model_run(spark, tables_dir)
    metrics = models.pick_best(run.holdout_auc().withColumn("cv_auc", F.lit(None).cast("double")))
    best = metrics.where("is_best").select(F.col("model").alias("best_model"), "auc")
    name = run.best_name()
    ranked = models.feature_importance(run.model(name), name)
    top = spark.createDataFrame(ranked[:1] or [(None, None)], "top_predictor string, top_importance double")
    savings = risk.early_warning_savings(score_shipments(spark, tables_dir)).select("caught_early", "savings")
    lift = exploration.risk_factor_lift(*_star(spark, tables_dir)).where(
        F.col("risk_factor") == "port_congestion"
    ).select(F.col("delta_pp").alias("port_congestion_delta_pp"))
    return best.crossJoin(top).crossJoin(savings).crossJoin(lift)


# --- exports ---------------------------------------------------------------------------------

def export_supplier_risk_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    sh, su, r = (read_table(spark, tables_dir, t) for t in ("shipments", "suppliers", "routes"))
    path = exports.export_csv(exploration.supplier_risk(sh, su, r),
                              f"{run_dir(spark, 'exports')}/supplier_risk")
    return exports.read_csv_export(spark, path, exports.SUPPLIER_RISK_SCHEMA)


def export_monthly_delay_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = exports.export_csv(exploration.monthly_delay_rates(*_star(spark, tables_dir)),
                              f"{run_dir(spark, 'exports')}/monthly_delay_rates")
    return exports.read_csv_export(spark, path, exports.MONTHLY_DELAY_SCHEMA)


def delay_prediction_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole modelling run: fit and compare, score the holdout with the winner and
    write the three CSV exports (plus the model comparison) to a fresh run folder."""
    run = model_run(spark, tables_dir)
    out = run_dir(spark, "delay_prediction_run")
    run.compare().write.mode("overwrite").parquet(f"{out}/model_comparison")
    scores = risk.shipment_risk_scores(run.scored_test())
    exports.export_csv(scores, f"{out}/shipment_risk_scores")
    sh, su, r = (read_table(spark, tables_dir, t) for t in ("shipments", "suppliers", "routes"))
    exports.export_csv(exploration.supplier_risk(sh, su, r), f"{out}/supplier_risk")
    exports.export_csv(exploration.monthly_delay_rates(sh, su, r), f"{out}/monthly_delay_rates")
    return exports.read_csv_export(spark, f"{out}/shipment_risk_scores", exports.RISK_SCORES_SCHEMA)


# --- open shipments ----------------------------------------------------------------------------

def _open_star(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in ("pending_shipments", "suppliers", "routes")]


def pending_scores(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = scoring.KEPT) -> DataFrame:
    """Open shipments joined to both dimensions and scored by the selected model."""
    run = model_run(spark, tables_dir)
    return scoring.score_open_shipments(*_open_star(spark, tables_dir), run.encoder, run.scaler, run.best_model(), keep)


def score_pending_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'score_pending_shipments')}/scores"
    pending_scores(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pending_risk_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = pending_scores(spark, tables_dir)
    return s.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("open_shipments"),
        F.avg("delay_probability").alias("avg_delay_probability"),
        F.count(F.when(F.col("risk_level") == "High", 1)).alias("high_risk"),
        F.sum("delay_probability").alias("expected_delays"),
    ).orderBy("supplier_id")


def pending_risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = pending_scores(spark, tables_dir)
    dist = risk.risk_distribution(s.withColumn("is_delayed", F.lit(None).cast("int")))
    return dist.select("risk_level", "shipments", "avg_prob")


def pending_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: open shipments, their order value, and that value weighted by the delay probability."""
    scored = pending_scores(spark, tables_dir, ("supplier_id", "order_value"))
    at_risk = F.col("delay_probability") * F.col("order_value").cast("double")
    return scored.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("open_shipments"), F.sum("order_value").alias("open_order_value"), F.sum(at_risk).alias("value_at_risk")
    )


def pending_risk_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per open shipment, the up to three features that raise its delay risk most by the logistic regression."""
    run = model_run(spark, tables_dir)
    rows = scoring.open_features(scoring.join_open_shipments(*_open_star(spark, tables_dir)), run.encoder, ("shipment_id", "supplier_id"))
    return scoring.risk_reasons(rows, dict(models.coefficients(run.model("logistic_regression"))), run.scaler)


def pending_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature, how far open shipments differ from the delivered ones that the model learned from."""
    run = model_run(spark, tables_dir)
    rows = scoring.open_features(scoring.join_open_shipments(*_open_star(spark, tables_dir)), run.encoder)
    return drift.feature_drift(run.table().select("features"), rows.select("features"))


def reroute_pending_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each open shipment at high risk, the route between the same cities with the lowest delay probability."""
    run = model_run(spark, tables_dir)
    pending, suppliers, routes = _open_star(spark, tables_dir)
    joined = scoring.join_open_shipments(pending, suppliers, routes, ("origin_city", "dest_city"))
    scored = scoring.score_joined(joined, run.encoder, run.scaler, run.best_model(), tuple(joined.columns))
    high = scored.where("risk_level = 'High'").drop("predicted_delay", "risk_level")
    # Numbered rows are written once, as they get other numbers when computed again.
    path = f"{run_dir(spark, 'reroute_pending_shipments')}/high_risk"
    high.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    high = spark.read.parquet(path)
    better = scoring.better_routes(high, routes, run.encoder, run.scaler, run.best_model())
    return high.join(better, "row", "left").select(
        "shipment_id", "supplier_id", "route_id", "delay_probability", "new_route_id", "new_delay_probability"
    )


def calibrate_delay_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows and open shipments with the model's delay probability and how often such shipments are late.

    Balanced training overstates the chance of a delay. The calibration is kept with the models."""
    run = model_run(spark, tables_dir)
    tested = run.scored_test().select(F.lit(False).alias("is_open"), "shipment_id", "is_delayed", "delay_probability")
    pending = pending_scores(spark, tables_dir).select(
        F.lit(True).alias("is_open"), "shipment_id", F.lit(None).cast("int").alias("is_delayed"), "delay_probability"
    )
    return run.calibration().transform(tested.unionByName(pending))


def pending_holding_cost(spark: SparkSession, tables_dir: str, cost_per_day: int = 50) -> DataFrame:
    """Open shipments with the days they are expected to be late and the holding cost of these days.

    The predictions of the holdout are written next to its ``delay_days`` under a fresh run folder."""
    run = model_run(spark, tables_dir)
    model = run.model(models.DAYS_LATE)
    tested = model.transform(run.table().where("is_test and delay_days is not null"))
    tested.select("shipment_id", "delay_days", "expected_delay_days").write.parquet(f"{run_dir(spark, 'pending_holding_cost')}/holdout")
    rows = scoring.open_features(scoring.join_open_shipments(*_open_star(spark, tables_dir)), run.encoder)
    return model.transform(models.assemble(rows)).select(
        "shipment_id", "supplier_id", "route_id", "expected_delay_days",
        (F.col("expected_delay_days") * cost_per_day).alias("expected_holding_cost"),
    )


def daily_dispatch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted open shipments, ranked by the money at risk, with a safer route for those at high risk.

    Writes a fresh run folder: rejected rows with their reasons to ``quarantine``, the ranked list as CSV
    to ``worklist``. Shipments without a supplier or route can't be scored and come last."""
    out = run_dir(spark, "daily_dispatch_plan")
    pending = loading.load_pending_shipments(spark, tables_dir, out).accepted
    suppliers, routes = (spark.read.parquet(f"{out}/{t}") for t in ("suppliers", "routes"))
    run = model_run(spark, tables_dir)
    fitted = run.encoder, run.scaler, run.best_model()
    joined = scoring.join_open_shipments(pending, suppliers, routes, ("origin_city", "dest_city"))
    scoring.score_joined(joined, *fitted, tuple(joined.columns)).drop("predicted_delay").write.parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    high = scored.where("risk_level = 'High'").drop("risk_level").withColumn("row", F.col("shipment_id"))
    better = scoring.better_routes(high, routes, *fitted).select(F.col("row").alias("shipment_id"), "new_route_id")
    plan = pending.select("shipment_id", "supplier_id", "route_id", "order_value").join(
        scored.select("shipment_id", "delay_probability", "risk_level"), "shipment_id", "left"
    ).join(better, "shipment_id", "left").select(
        "shipment_id", "supplier_id", "route_id", "order_value", "delay_probability", "risk_level",
        (F.col("delay_probability") * F.col("order_value").cast("double")).alias("value_at_risk"), "new_route_id",
    )
    ranked = numbered(plan, [F.col("value_at_risk").desc_nulls_last(), F.col("shipment_id")], "priority", f"{out}/ranked")
    exports.export_csv(ranked.orderBy("priority"), f"{out}/worklist")
    return exports.read_csv_export(spark, f"{out}/worklist", exports.DISPATCH_PLAN_SCHEMA)

"""Feature queries against DuckDB; split, folds and weights against their rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from delaylens.operators import features, sampling
from delaylens.plans import model_jobs
from tests.oracle import assert_same, duck

CASES = [
    (model_jobs.encode_categories, features.ENCODE_CATEGORIES_SQL),
    (model_jobs.calendar_features, features.CALENDAR_FEATURES_SQL),
    (model_jobs.value_per_kg, features.VALUE_PER_KG_SQL),
    (model_jobs.days_buffer, features.DAYS_BUFFER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_calendar_and_value_edge_rows(spark):
    df = spark.createDataFrame(
        [(1, "2024-12-30", "10.00", "0.0"), (2, None, "10.00", "0.1"), (3, "2024-03-01", "10.00", None)],
        "shipment_id long, d string, order_value string, weight_kg string",
    ).select(
        "shipment_id", F.col("d").cast("date").alias("order_date"),
        F.col("order_value").cast("decimal(12,2)").alias("order_value"),
        F.col("weight_kg").cast("decimal(10,1)").alias("weight_kg"),
    )
    cal = {r.shipment_id: r for r in features.calendar_features(df).collect()}
    assert (cal[1].month, cal[1].quarter, cal[1].day_of_week, cal[1].is_peak_season) == (12, 4, 0, 1)
    assert (cal[2].month, cal[2].is_peak_season) == (None, 0)
    vpk = {r.shipment_id: r.value_per_kg for r in features.value_per_kg(df).collect()}
    assert vpk == {1: 100.0, 2: 100.0, 3: None}


def test_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), (None,)], "transport_mode string")
    for c in ("tier", "country", "product_category"):
        df = df.withColumn(c, F.lit("x"))
    coded = features.apply_encoder(df, features.category_encoder().fit(df))
    got = {r.transport_mode: r.transport_enc for r in coded.collect()}
    assert got == {"B": 0, "a": 1, "b": 2, None: 3}


def test_largest_remainder_example():
    assert sampling.largest_remainder_quota({1: 957, 0: 1043}, 400) == {1: 191, 0: 209}


def test_unseen_category_gets_the_null_code(spark):
    train = spark.createDataFrame([("Air", "T1", "X", "a"), ("Sea", "T2", "Y", "b")],
                                  "transport_mode string, tier string, country string, product_category string")
    encoder = features.category_encoder().fit(train)
    new = spark.createDataFrame([("Rail", "T1", "X", "a"), (None, "T1", "X", "a")],
                                "transport_mode string, tier string, country string, product_category string")
    codes = [r.transport_enc for r in features.apply_encoder(new, encoder).collect()]
    assert codes == [2, 2]


def test_feature_matrix_by_hand(spark):
    rows = [
        (1, 0.91, "Poland", "Tier-2", 1200, "Sea", "Tools", 20.0, 500.0, 9, 7, 1, 0, 1, 0, "2024-12-30", 1),
        (2, 0.5, "Kenya", "Tier-1", None, "Air", "Wool", 0.0, 30.0, 3, 5, 0, 1, None, 1, "2023-05-07", 0),
        (3, 0.5, "Angola", "Tier-0", 1, "A", "A", 1.0, 1.0, 1, 1, 1, 1, 1, 1, "2023-05-07", None),  # no label: not a modelling row
    ]
    schema = (
        "shipment_id long, reliability_score double, country string, tier string, distance_km int, transport_mode string, "
        "product_category string, weight_kg double, order_value double, expected_days int, avg_days int, weather_risk int, "
        "port_congestion int, supplier_issue int, demand_spike int, day string, is_delayed int"
    )
    table = spark.createDataFrame(rows, schema).withColumn("order_date", F.col("day").cast("date"))
    got = {r.shipment_id: (r.features, r.label) for r in features.feature_matrix(table).collect()}
    assert got == {
        1: ([0.91, 1, 1, 1200, 1, 0, 20, 500, 25, 9, 2, 1, 0, 1, 0, 12, 4, 0, 1], 1),
        2: ([0.5, 0, 0, 0, 0, 1, 0, 30, 300, 3, -2, 0, 1, 0, 1, 5, 2, 6, 0], 0),
    }


def test_scaler_and_weights_by_hand(spark):
    low, high = [5.0, *map(float, range(1, 19))], [5.0, *(k + 2.0 * k for k in range(1, 19))]
    scaler = sampling.standardize(spark.createDataFrame([(low,), (high,)], "features array<double>")).collect()
    assert [(r.feature, r.position) for r in scaler] == [(f, k) for k, f in enumerate(features.FEATURES)]
    assert tuple(scaler[0])[2:] == (5.0, 0.0, 1.0)
    assert [tuple(r)[2:] for r in scaler[1:]] == [pytest.approx((2 * k, k, k)) for k in range(1, 19)]
    weights = sampling.class_weights(spark.createDataFrame([(0,), (0,), (1,), (0,)], "label int")).collect()
    assert [tuple(r) for r in weights] == [(0, 3, pytest.approx(4 / 6)), (1, 1, 2.0)]

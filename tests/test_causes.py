"""Delay records, hotspots and expected delays, against SQL and plain versions."""

from __future__ import annotations

from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from delaylens.operators.causes import SUPPLIER_DELAYS_AGAINST_EXPECTED_SQL, TRAITS, delay_hotspots, supplier_delays_against_expected
from delaylens.operators.history import DELAY_HISTORY_FEATURES_SQL, delay_history_features
from delaylens.plans import jobs
from delaylens.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_delay_history_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(jobs.delay_history_features(spark, folder), duck(folder), DELAY_HISTORY_FEATURES_SQL)


def test_delay_history_knows_only_the_past(spark):
    rows = [
        (1, date(2024, 1, 1), 7, 1, 4, 1),  # known on January 5
        (2, date(2024, 1, 5), 7, 1, 0, 0),  # known on the day it was ordered
        (3, date(2024, 1, 6), 7, 2, None, 1), (4, date(2024, 1, 6), 7, None, -1, 1), (5, None, 7, 1, 1, 1), (6, date(2024, 1, 6), None, 1, 2, None),
    ]
    table = spark.createDataFrame(rows, "shipment_id long, order_date date, supplier_id long, route_id long, actual_days int, is_delayed int")
    got = {r.shipment_id: tuple(r)[4:] for r in delay_history_features(table, table).collect()}
    none = (0, None)
    assert got == {1: none * 2, 2: none * 2, 3: (2, 0.5, *none), 4: (2, 0.5, *none), 5: none * 2, 6: (*none, 2, 0.5)}
    assert delay_history_features(table, table.limit(0)).count() == 0
    assert {r.supplier_outcomes for r in delay_history_features(table.limit(0), table).collect()} == {0}


def _plain_hotspots(rows: list) -> dict:
    n, late = Counter(), Counter()
    for r in rows:
        traits = []
        for c in TRAITS:
            value = r[c].strip().lower() if isinstance(r[c], str) else r[c]
            if value and (isinstance(value, str) or value == 1):
                traits.append((c, value))
        for size in range(len(traits) + 1):
            for some in combinations(traits, size):
                n[some] += 1
                late[some] += r.is_delayed
    rate = lambda some: Fraction(late[some], n[some])
    frequent = [some for some in n if some and n[some] * 100 >= n[()]]
    hot = [some for some in frequent if all(rate(some) > rate(some[:k] + some[k + 1:]) for k in range(len(some)))]
    return {tuple(dict(some).get(c) for c in TRAITS): (n[some], late[some]) for some in hot}


def test_expected_delays_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(jobs.supplier_delays_against_expected(spark, folder), duck(folder), SUPPLIER_DELAYS_AGAINST_EXPECTED_SQL)


def test_own_labels_never_change_the_expectation(spark, small_dir):
    shipments = read_table(spark, small_dir, "shipments")
    own = F.col("supplier_id") == 1001
    turned = shipments.withColumn("is_delayed", F.when(own, 1 - F.col("is_delayed")).otherwise(F.col("is_delayed")))
    first, second = (supplier_delays_against_expected(t).where(own).first() for t in (shipments, turned))
    assert abs(first.expected_delayed - second.expected_delayed) < 1e-6 and first.delayed != second.delayed

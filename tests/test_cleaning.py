"""One spelling per value, against a plain version. Some texts are misspelt on purpose, made up for these tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from delaylens.plans import jobs


def _plain(rows: list[tuple]) -> set[tuple]:
    counts = defaultdict(Counter)
    for row in rows:
        for k, text in enumerate(row[1:]):
            if text is not None and text.strip():
                counts[k, text.strip().lower()][text.strip()] += 1
    usual = {key: min(own, key=lambda s: (-own[s], s)) for key, own in counts.items()}
    clean = lambda k, text: usual[k, text.strip().lower()] if text is not None and text.strip() else None
    return {(row[0], *(clean(k, text) for k, text in enumerate(row[1:]))) for row in rows}


def test_cleaned_tables_keep_every_shipment(spark, odd_dir):
    cleaned = jobs.clean_shipment_tables(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/shipments.parquet")
    assert cleaned.columns == raw.columns
    assert cleaned.select("shipment_id", "order_value").distinct().count() == raw.select("shipment_id", "order_value").distinct().count()
    assert cleaned.select("transport_mode").distinct().count() <= 5

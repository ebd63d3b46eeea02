"""Running totals and neighbours along a global order without a single-task window.

A window with ORDER BY and no PARTITION BY moves every row to one task. Here rows are
first cut into buckets by a column that is monotone in the order (the top bits of a hash,
or a slice of the probability range); totals per bucket are tiny, so the offset of every
bucket is a cheap running sum over buckets, and the windows inside a bucket run in
parallel. The result equals the single global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(df: DataFrame, bucket: str, order: list[Column], sums: list[str],
                keys: list[str] | None = None) -> DataFrame:
    """Add ``<c>_before`` for each column in ``sums``: the total of ``c`` over all rows of
    the same ``keys`` group that come earlier in the order (bucket ascending, then
    ``order`` inside the bucket).

    ``bucket`` must be monotone in the order: every row of a lower bucket comes earlier.
    Callers bound the number of (keys, bucket) pairs (at most a few million), so the
    per-bucket offsets are broadcast without a count.
    """
    keys = keys or []
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumns({f"_{c}_local": F.coalesce(F.sum(c).over(inner), F.lit(0)) for c in sums})
    totals = df.groupBy(*keys, bucket).agg(*[F.sum(c).alias(f"_{c}_bucket") for c in sums])
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, bucket,
        *[F.coalesce(F.sum(f"_{c}_bucket").over(across), F.lit(0)).alias(f"_{c}_offset") for c in sums],
    )
    joined = local.join(F.broadcast(offsets), [*keys, bucket])
    return joined.withColumns(
        {f"{c}_before": F.col(f"_{c}_offset") + F.col(f"_{c}_local") for c in sums}
    ).drop(*[f"_{c}_local" for c in sums], *[f"_{c}_offset" for c in sums])


def next_values(df: DataFrame, bucket: str, order: list[Column], cols: list[str]) -> DataFrame:
    """Add ``next_<c>``: the value of ``c`` on the following row in the global order (null
    on the last row). Inside a bucket this is a lead; the last row of a bucket takes the
    first row of the next non-empty bucket. The number of buckets is bounded by the caller,
    so the per-bucket first rows are broadcast without a count."""
    inner = Window.partitionBy(bucket).orderBy(*order)
    with_lead = df.withColumns({f"_lead_{c}": F.lead(c).over(inner) for c in cols}).withColumn(
        "_pos_in_bucket", F.row_number().over(inner)
    )
    firsts = with_lead.where(F.col("_pos_in_bucket") == 1).select(bucket, *cols)
    across = Window.orderBy(bucket)
    next_first = firsts.select(bucket, *[F.lead(c).over(across).alias(f"_nb_{c}") for c in cols])
    joined = with_lead.join(F.broadcast(next_first), bucket)
    return joined.withColumns(
        {f"next_{c}": F.coalesce(F.col(f"_lead_{c}"), F.col(f"_nb_{c}")) for c in cols}
    ).drop(*[f"_lead_{c}" for c in cols], *[f"_nb_{c}" for c in cols], "_pos_in_bucket")


def numbered(df: DataFrame, order: list[Column], name: str, path: str) -> DataFrame:
    """``df`` with ``name``: 1, 2, 3 and so on in ``order``, which must leave no ties.

    Spark sorts the rows by range and writes them to ``path`` with their place in their partition; the
    rows of earlier partitions are added on reading. One offset per partition is broadcast.
    """
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", part)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    joined = rows.join(F.broadcast(offsets), "_part")
    return joined.select((F.col("_offset") + place + 1).alias(name), *df.columns)

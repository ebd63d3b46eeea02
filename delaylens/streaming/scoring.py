"""Streaming scores of open shipments with a model fitted beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from delaylens.operators.scoring import score_open_shipments
from delaylens.streaming.upserts import run_to_end


def run_scoring(stream: DataFrame, suppliers: DataFrame, routes: DataFrame, encoder, scaler, model,
                out_path: str, checkpoint: str):
    """Append scores of every arriving open shipment to ``out_path`` (exactly once)."""
    scored = score_open_shipments(stream, suppliers, routes, encoder, scaler, model)
    return run_to_end(scored.writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", checkpoint).option("path", out_path))

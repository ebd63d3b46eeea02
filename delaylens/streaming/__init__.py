"""Structured Streaming jobs that keep delay tables current as shipment files land.

Aggregates are Spark stateful aggregations in update mode. Each micro-batch writes the
groups it changed into a new version of the table; rewriting a batch id replaces its version, so a
batch replayed after a failure leaves no duplicate. Checkpoints record which files were consumed, so a restart neither
skips nor repeats input.
"""

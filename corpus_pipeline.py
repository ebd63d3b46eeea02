"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the documents its predecessor kept and is written to the shared work folder before the next one
starts, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.decontamination import without_benchmark_items
from delaylens.llm.languages import UNKNOWN, learn_languages, predict_languages
from delaylens.llm.mixing import mix_sources
from delaylens.llm.near_duplicates import without_near_duplicates
from delaylens.llm.ring_shards import assign_shards
from delaylens.llm.storage import saved, without


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in which no language can be told: those without text or letters.

    If no document has a ``lang`` to learn from, all documents with letters stay.
    """
    model = learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs, width=5, percent=80)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the ``benchmark`` table, word for word or nearly so."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; a document that the mix takes twice is there twice."""
    mixed = mix_sources(docs, weights=[3, 1, 2], share=1.5)
    copy = without(docs, "mix_copy", "copies")
    return mixed.where("copies > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to 16 shards of equal row counts, with a gapless ``slot`` in each."""
    return assign_shards(docs, ["doc_id", "text"], shards=16)


STAGES = [
    ("known_language", known_language),
    ("unique_texts", unique_texts),
    ("free_of_benchmarks", free_of_benchmarks),
    ("mixed_sources", mixed_sources),
    ("training_shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; returns them with ``shard`` and ``slot``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs

"""The corpus operators applied to whole tables of one folder, with production settings."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.decontamination import benchmark_matches
from delaylens.llm.languages import learn_languages, predict_languages
from delaylens.llm.mixing import mix_sources
from delaylens.llm.near_duplicates import near_duplicate_components
from delaylens.llm.quality import judge_quality, learn_quality
from delaylens.llm.repeated_lines import without_repeated_lines
from delaylens.llm.ring_shards import assign_shards
from delaylens.llm.secret_scan import RULES, find_secrets, joined_spans
from delaylens.llm.toxicity import learn_toxicity, score_toxicity
from delaylens.llm.storage import saved
from delaylens.llm.url_filter import UrlRule, judge_urls
from delaylens.llm.vector_codes import compress_vectors
from delaylens.llm.web_archive import archive_folder, read_archive, write_archive


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document: three-word shingles, 85% of the union shared."""
    found = near_duplicate_components(_table(spark, folder, "documents"), width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, ["doc_id", "text_crc32"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of 1.5 times the corpus, sources weighing 3, 1, 2 in turn."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(documents, weights=[3, 1, 2], share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and the number of changed words."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _fold(folds: int) -> Column:
    """The fold of a document, from 0, by its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out third."""
    documents = _table(spark, folder, "documents").withColumn("held_out", _fold(3) == 1)
    model = learn_languages(documents.where("not held_out"))
    return predict_languages(documents.select("doc_id", "text", "held_out"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(documents, learn_quality(documents, _table(spark, folder, "labels"))).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, by a model that has not seen the held-out fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    model = learn_toxicity(documents.where("not held_out"), _table(spark, folder, "labels"))
    return score_toxicity(documents, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = ["assign", "access", "hex"]
    counts = [F.size(F.filter("secrets", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined_spans(F.col("secrets"), base).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("secrets"), [rule.kind for rule in RULES]).alias("spans"),
    )


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles and report what is read back from them."""
    pages = _table(spark, folder, "pages")
    bundles = archive_folder(pages)
    return read_archive(write_archive(pages, bundles), bundles).drop("payload")


URL_RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document repeat in others and go, and a digest of what stays."""
    left = without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"), shortest=20, at_least=3)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-byte code for every embedding, with its error, that of its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = saved(coded, "vector_codes")
    by_label = saved(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "vector_codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

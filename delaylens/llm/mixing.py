"""Mix the sources of a corpus to target weights.

Every source gets a budget of words. Whole documents are taken, repeated where a source must give more than it has,
and a hash of the document decides which ones: those below a threshold. A larger budget only raises the threshold, so
the documents of a small mix are part of every larger one. The thresholds come from two small histograms of words
by source and hash bucket: the first finds the bucket where a budget runs out, the second splits only that
bucket. Nothing is sorted, and the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.storage import saved, without

BUCKET_BITS = 12
MOST_COPIES = 2

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words, cut at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float) -> DataFrame:
    """A target for every source of ``sizes`` (``source``, ``source_size``).

    Sources in order of code points, null last, take the weights in turn. The targets add up to ``share`` times all
    sizes, but none is above MOST_COPIES times its source's size: what is beyond that goes to the others
    by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    most = MOST_COPIES * F.col("source_size")
    # Sources are full in order of size per weight, so the full ones are the first few of this order.
    by_need = Window.orderBy(most / F.col("weight"), F.col("source").isNull(), "source")
    earlier, later, whole = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    # The first source that its level does not fill has the highest of these levels.
    open_level = F.max(F.when(most >= F.col("level") * F.col("weight"), F.col("level"))).over(whole)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", open_level)
        .select("source", "source_size", F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), most)).alias("target"))
    )


def _boundary(histogram: DataFrame, missing: str) -> DataFrame:
    """The bucket of each source in which ``missing`` words are reached, and what is still missing before it."""
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    return (
        histogram.withColumn("upto", upto)
        .where(F.col("upto") >= F.col(missing))
        .groupBy("source")
        .agg(F.min_by(F.struct("bucket", "size", (F.col(missing) - F.col("upto") + F.col("size")).alias("missing")), "bucket").alias("edge"))
        .select("source", F.col("edge.bucket").alias("bucket"), F.col("edge.size").alias("size"), F.col("edge.missing").alias("missing"))
    )


def mixing_plan(rows: DataFrame, weights: list[int], share: float) -> DataFrame:
    """How much each source gives: ``source``, ``source_size``, ``target``, ``copies`` and ``threshold``.

    ``rows`` has ``source``, ``size`` and ``place``, a hash of the document. All documents are taken ``copies``
    times, and those whose place is below the threshold once more.
    """
    coarse = F.shiftrightunsigned("place", 64 - BUCKET_BITS)
    fine = F.shiftrightunsigned("place", 64 - 2 * BUCKET_BITS)
    first = saved(rows.groupBy("source", coarse.alias("bucket")).agg(F.sum("size").alias("size")), "mixing")
    targets = source_targets(first.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = saved(
        targets.withColumn("copies", copies).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "mixing"
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    edge = saved(_boundary(first.join(targets.drop("source_size"), same(first, targets)).select(first["*"], "rest").where("rest > 0"), "rest"), "mixing")
    inside = (
        rows.join(edge, same(rows, edge) & (coarse == edge["bucket"]))
        .groupBy(rows["source"], fine.alias("bucket"))
        .agg(F.sum(rows["size"]).alias("size"), F.first("missing").alias("missing"))
    )
    last = _boundary(inside, "missing")
    # The last bucket is taken if that comes nearer to the target than leaving it.
    end = last.select(F.col("source").alias("of"), (F.col("bucket") + (2 * F.col("missing") > F.col("size")).cast("long")).alias("end"))
    return saved(
        targets.join(end, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "copies", F.coalesce("end", F.lit(0)).alias("threshold")
        ),
        "mixing",
    )


def mix_sources(documents: DataFrame, weights: list[int], share: float = 1.5) -> DataFrame:
    """Add to each of ``documents`` (``doc_id``, ``text``, ``source``) how often the mix takes it.

    New columns: ``size`` (words), ``source_size``, ``target`` (of its source) and ``copies``, from 0 to MOST_COPIES;
    columns of ``documents`` with these names are replaced. Null is a source of its own. Empty texts have size 0 and
    are taken like others of their source, and equal rows are taken alike. A source ends within half of one
    document of its target, or within a 16-millionth of its size.
    """
    documents = documents.drop("size", "source_size", "target", "copies")
    place = without(documents, "mix_place", "size")
    sized = documents.withColumn("size", word_count("text")).withColumn(place, F.xxhash64("doc_id", "text"))
    rows = saved(sized.select("source", "size", F.col(place).alias("place")), "mixing")
    plan = mixing_plan(rows, weights, share).select(F.struct("*").alias("mix_plan"))
    given = F.col("mix_plan")
    below = F.shiftrightunsigned(place, 64 - 2 * BUCKET_BITS) < given["threshold"]
    return sized.join(plan, F.col("source").eqNullSafe(given["source"])).select(
        *(F.col(f"`{c}`") for c in documents.columns),
        "size",
        given["source_size"].alias("source_size"),
        given["target"].alias("target"),
        (given["copies"] + below.cast("long")).alias("copies"),
    )

"""Near-duplicate texts by MinHash with tensored banding, confirmed on full shingle sets.

A text's shingles are its distinct runs of a few words. Ordinary banding needs new MinHash values for every
hash table. Here two small collections of half keys are computed instead, and every pair of a left and a right
half key addresses one table: 2 x 8 half keys of two MinHash values each give 64 tables from 32 values.

In each table cell, all members are compared with two of them: the most typical text (the one whose half keys
are shared most often, usually the original that the others were edited from) and then, unless both are known to
belong together, a random one. So a cell of n texts costs about 2n comparisons, not n * n.

That finds most components, but not surely every link. An exact set-similarity join then looks for links between
different components. Shingles have a fixed order, rare ones first, and two sets that are similar enough share one of
the first few. Pairs that do are left out only if their sizes, the places of the shared shingle, or the parities or numbers
of their shingles by hash bucket rule out a link; all others are compared in full. So the components are those of an all-pairs
comparison.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.components import connected_components
from delaylens.llm.storage import discard, row_key, saved, without
from delaylens.llm.words import mix, split_words, windows

VALUES_PER_HALF = 2
MISSED = 1e-4

# The shingles of all texts are counted in this many counters, by hash. Tasks add up their counters in parts of this size.
COUNTERS = 1 << 22
COUNTERS_PER_PART = 1 << 12
PARITY_WORDS = 8
# Hash buckets in which the shingles of a text are counted, up to 255.
BUCKETS = 256
# Texts that share a first shingle are compared in blocks of about this many.
BLOCK = 500

_SKETCH = "row long, doc_id long, n_shingles long, shape binary, halves array<long>, first array<long>, parity array<long>, counts binary"


def half_keys_needed(similarity: float) -> int:
    """Half keys on each side, so that texts of this similarity share a cell but for one case in 10,000."""
    equal = min(similarity**VALUES_PER_HALF, 1 - 1e-9)
    return max(2, math.ceil(math.log(MISSED / 2) / math.log(1 - equal)))


def _shingle_sets(column: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, chunk by chunk."""
    for chunk in split_words(column):
        runs, at = windows(chunk.hashes(), chunk.word_at, width)
        yield [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def _shape(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _half_keys(sets: list[np.ndarray], halves: int) -> np.ndarray:
    """One row of 2 * halves keys for each set; rows of empty sets are zero."""
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    out = np.zeros((len(sets), 2 * halves), np.uint64)
    if len(full):
        shingles = np.concatenate(sets)
        at = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        factors = mix(np.arange(2 * halves * VALUES_PER_HALF, dtype=np.uint64)) | np.uint64(1)
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat(shingles * factor, at)
            out[full, k // VALUES_PER_HALF] = mix(out[full, k // VALUES_PER_HALF] + least)
    return out


def _first_shingles(sets: list[np.ndarray], percent: int, counts: np.ndarray) -> pa.ListArray:
    """Of each set, as many shingles as it takes to share one with every similar set: by their counter in ``counts``, then by hash."""
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = shingles[np.argsort((owner << 32) + counts[_counters(shingles)], kind="stable")]
    wanted = np.where(sizes > 0, sizes * (100 - percent) // 100 + 1, 0)
    place = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.concatenate(([0], np.cumsum(wanted))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, shingles[place < wanted[owner]].view(np.int64))


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """64 * PARITY_WORDS bits for each set; a shingle flips one, so two sets differ in at least as many shingles as bits."""
    out = np.zeros((len(sets), PARITY_WORDS), np.uint64)
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    if len(full):
        places = mix(np.concatenate(sets), 1)
        at = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        bits, words = np.uint64(1) << (places & np.uint64(63)), (places >> np.uint64(6)) % np.uint64(PARITY_WORDS)
        for k in range(PARITY_WORDS):
            out[full, k] = np.bitwise_xor.reduceat(np.where(words == k, bits, np.uint64(0)), at)
    return out


def _bucket_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each bucket. Two sets differ in at least as many shingles as their counts do."""
    return np.minimum(np.bincount((mix(shingles, 2) % np.uint64(BUCKETS)).astype(int), minlength=BUCKETS), 255).astype(np.uint8).tobytes()


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles, 3) % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many of all ``texts`` have the shingles of each counter. Unlike shingles may share one: counts only order them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for sets in _shingle_sets(batch["text"], width):
                np.add.at(counts, _counters(np.concatenate([np.zeros(0, np.uint64), *sets])), np.uint32(1))
        parts = counts.reshape(-1, COUNTERS_PER_PART)
        used = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[k].tobytes() for k in used], pa.binary())], ["part", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS_PER_PART, np.int64)
        for counts in part["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        return pa.table({"part": part["part"][:1], "counts": pa.array([np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()], pa.binary())})

    schema = "part long, counts binary"
    out = np.zeros((COUNTERS // COUNTERS_PER_PART, COUNTERS_PER_PART), np.int32)
    for row in texts.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).toArrow().to_pylist():
        out[row["part"]] = np.frombuffer(row["counts"], np.int32)
    return out.ravel()


def _sketch(width: int, halves: int, percent: int, counts: Broadcast[np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sets in _shingle_sets(batch["text"], width):
                keys, parities = _half_keys(sets, halves).view(np.int64), _parities(sets).view(np.int64)
                part = batch.slice(first, len(sets))
                first += len(sets)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row"],
                        part["doc_id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_shape(s) for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, 2 * halves, dtype=np.int32), keys.ravel()),
                        _first_shingles(sets, percent, counts.value),
                        pa.ListArray.from_arrays(np.arange(0, parities.size + 1, PARITY_WORDS, dtype=np.int32), parities.ravel()),
                        pa.array([_bucket_counts(s) for s in sets], pa.binary()),
                    ],
                    ["row", "doc_id", "n_shingles", "shape", "halves", "first", "parity", "counts"],
                )

    return run


def _full_sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sets in _shingle_sets(batch["text"], width):
                wanted = batch["shape"].slice(first, len(sets)).to_pylist()
                first += len(sets)
                found = [s for s, shape in zip(sets, wanted, strict=True) if _shape(s) == shape]
                at = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
                values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_shape(s) for s in found], pa.binary()), pa.ListArray.from_arrays(at, values)],
                    ["shape", "shingles"],
                )

    return run


def _cells(shapes: DataFrame, halves: int) -> DataFrame:
    """Table cells with more than one shape: ``cell``, ``shape``, ``n_shingles`` and ``typical``."""
    keys = shapes.select("shape", "n_shingles", F.posexplode("halves").alias("slot", "half"))
    shared = keys.groupBy("slot", "half").agg(F.count("*").alias("n")).where("n > 1")
    left, right = F.filter("keys", lambda k: k["slot"] < halves), F.filter("keys", lambda k: k["slot"] >= halves)
    cells = F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a, b))))
    return (
        keys.join(shared, ["slot", "half"])
        .groupBy("shape", "n_shingles")
        .agg(F.sum("n").alias("typical"), F.collect_list(F.struct("slot", "half")).alias("keys"))
        .select("shape", "n_shingles", "typical", F.explode(cells).alias("cell"))
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets share at least ``percent`` of all their shingles."""
    a, b = (sets.select(F.col("shape").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both))
        .select("a", "b")
    )


def _alike(percent: int):
    """Of pairs with the counts of both sets, those that may share ``percent`` of their union."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BUCKETS).astype(int) for c in ("counts_a", "counts_b"))
            both = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            fits = (100 + percent) * np.abs(a - b).sum(1) <= (100 - percent) * both
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return run


def _open_pairs(shapes: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of shapes from different components of ``joined`` that may be similar enough."""
    firsts = shapes.select("shape", F.posexplode("first").alias("place", "shingle"))
    shared = firsts.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    firsts = saved(firsts.join(shared, "shingle"), "near_duplicates")
    about = shapes.join(joined.withColumnRenamed("node", "shape"), "shape", "left").select(
        "shape", "n_shingles", "parity", F.coalesce("component", "shape").alias("component")
    )
    # A shingle whose texts are all in one component has nothing to add.
    placed = saved(firsts.join(about, "shape"), "near_duplicates")
    discard(firsts)
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    open_places = placed.join(mixed.select("shingle"), "shingle", "left_semi").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    left = open_places.withColumn("block", F.pmod(F.xxhash64("shape"), "blocks").cast("int")).alias("l")
    right = open_places.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("r")
    size_l, size_r = F.col("l.n_shingles"), F.col("r.n_shingles")
    flipped = sum((F.bit_count(F.col("l.parity")[k].bitwiseXOR(F.col("r.parity")[k])) for k in range(PARITY_WORDS)), F.lit(0))
    may_link = (
        (F.col("l.shape") < F.col("r.shape"))
        & (F.col("l.component") != F.col("r.component"))
        & ((100 + percent) * F.least(size_l - F.col("l.place"), size_r - F.col("r.place")) >= percent * (size_l + size_r))
        & ((100 + percent) * flipped <= (100 - percent) * (size_l + size_r))
    )
    same = (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.block") == F.col("r.block"))
    pairs = saved(left.join(right, same & may_link).select(F.col("l.shape").alias("a"), F.col("r.shape").alias("b")).distinct(), "near_duplicates")
    discard(placed)
    for side in "ab":
        own = shapes.select(F.col("shape").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("counts").alias(f"counts_{side}"))
        pairs = pairs.join(own, side)
    return pairs.mapInArrow(_alike(percent), "a binary, b binary")


def near_duplicate_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) whose shingle sets overlap by ``percent`` of their union or more.

    Returns for each row: ``row`` (a hash of doc_id and text), ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links lead to, itself included), ``kept`` (whether that is the row's own doc_id), ``shape`` (equal
    for equal shingle sets, null without words) and ``component`` (equal for all rows that links join; it tells groups
    apart that share a ``component_id``, because their rows share a doc_id).
    A-Z count as a-z. A text with fewer than ``width`` words is one shingle. Null texts and texts without words are
    linked with nothing. Rows with the same doc_id count as separate texts; null ids never name a component unless
    it has no other.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", row_key("doc_id", "text"))
    halves = half_keys_needed(percent / 100)
    counts = documents.sparkSession.sparkContext.broadcast(_shingle_counts(texts, width))
    sketches = saved(texts.mapInArrow(_sketch(width, halves, percent, counts), _SKETCH), "near_duplicates")
    counts.destroy()
    shapes = saved(
        sketches.where("shape is not null")
        .groupBy("shape")
        .agg(
            F.first("n_shingles").alias("n_shingles"),
            F.first("halves").alias("halves"),
            F.first("first").alias("first"),
            F.first("parity").alias("parity"),
            F.first("counts").alias("counts"),
            F.min("doc_id").alias("doc_id"),
            F.min("row").alias("row"),
            F.count("*").alias("copies"),
        ),
        "near_duplicates",
    )
    texts_of = saved(sketches.select("row", "doc_id", "n_shingles", "shape"), "near_duplicates")
    discard(sketches)
    cells = saved(_cells(shapes, halves), "near_duplicates")
    member = F.struct("shape", "n_shingles")
    centres = cells.groupBy("cell").agg(
        F.max_by(member, F.struct("typical", "shape")).alias("typical_one"),
        F.min_by(member, F.xxhash64("cell", "shape")).alias("random_one"),
        F.count("*").alias("n"),
    )
    near_size = 100 * F.least("n_shingles", "centre.n_shingles") >= percent * F.greatest("n_shingles", "centre.n_shingles")
    pairs = saved(
        cells.join(centres.where("n > 1"), "cell")
        .select("shape", "n_shingles", F.posexplode(F.array("typical_one", "random_one")).alias("turn", "centre"))
        .where(near_size & (F.col("shape") != F.col("centre.shape")))
        .groupBy(F.least("shape", "centre.shape").alias("a"), F.greatest("shape", "centre.shape").alias("b"))
        .agg(F.min("turn").alias("turn")),
        "near_duplicates",
    )
    discard(cells)
    members = pairs.select(F.explode(F.array("a", "b")).alias("shape")).distinct()
    wanted = saved(shapes.join(members, "shape", "left_semi").select("row", "shape"), "near_duplicates")
    sets = saved(
        texts.join(wanted.hint("shuffle_hash"), "row").select("text", "shape").mapInArrow(_full_sets(width), "shape binary, shingles array<long>"),
        "near_duplicates",
    )
    links = saved(_similar(pairs.where("turn = 0"), sets, percent), "near_duplicates")
    joined = connected_components(links)
    a, b = (joined.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    open_pairs = (
        pairs.where("turn = 1").join(a, "a", "left").join(b, "b", "left").where("coalesce(of_a, a) != coalesce(of_b, b)")
    )
    joined = connected_components(links.unionByName(_similar(open_pairs.select("a", "b"), sets, percent)))
    discard(pairs, wanted, sets, links)

    pairs = saved(_open_pairs(shapes, joined, percent), "near_duplicates")
    members = pairs.select(F.explode(F.array("a", "b")).alias("shape")).distinct()
    wanted = saved(shapes.join(members, "shape", "left_semi").select("row", "shape"), "near_duplicates")
    sets = saved(texts.join(wanted, "row").select("text", "shape").mapInArrow(_full_sets(width), "shape binary, shingles array<long>"), "near_duplicates")
    known = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    joined = connected_components(known.unionByName(_similar(pairs, sets, percent)))
    discard(pairs, wanted, sets)

    named = shapes.join(joined.withColumnRenamed("node", "shape"), "shape", "left").withColumn("component", F.coalesce("component", "shape"))
    least = named.where("component != shape or copies > 1 or doc_id is null").select("component").distinct()
    grouped = named.join(least, "component", "left_semi")
    least_id = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = saved(grouped.join(least_id, "component").select("shape", "component", "component_id"), "near_duplicates")
    discard(shapes)
    return texts_of.join(ids, "shape", "left").select(
        "row",
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"),
        "shape",
        F.coalesce("component", "shape").alias("component"),
    )


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one text left of each near-duplicate component, with all their columns.

    The row with the smallest doc_id stays; if several texts of a component have that doc_id, one does. Of rows that are
    equal in doc_id and text, one stays. Null texts and texts without words all stay, repeated or not.
    """
    found = near_duplicate_components(documents, width, percent).where("shape is not null")
    # Equal rows are counted before they meet, so no task gets all copies of one text.
    rows = saved(
        found.groupBy("component", "doc_id", "row").agg(F.first("component_id").alias("component_id"), F.count("*").alias("copies")),
        "near_duplicates",
    )
    is_least = F.col("doc_id").eqNullSafe(F.col("component_id"))
    shared = rows.where(is_least).groupBy("component").agg(F.min("row").alias("best"), F.count("*").alias("n")).where("n > 1")
    beaten = rows.where(is_least).join(shared, "component").where("row != best")
    # Most rows of a corpus stay and have no copy, so the shorter list is that of all others.
    leaving = saved(rows.where(~is_least).select("row", "doc_id").unionByName(beaten.select("row", "doc_id")), "near_duplicates")
    repeated = saved(rows.where(is_least & (F.col("copies") > 1)).select("row", "doc_id"), "near_duplicates")
    discard(rows)

    key = without(documents, "text_row")
    keyed = documents.withColumn(key, row_key(F.col("doc_id").cast("long"), "text"))

    def listed(rows: DataFrame) -> Column:
        return (keyed[key] == rows["row"]) & keyed["doc_id"].cast("long").eqNullSafe(rows["doc_id"])

    listed_once = leaving.unionByName(repeated)
    single = keyed.join(listed_once, listed(listed_once), "left_anti").drop(key)
    copies = keyed.join(repeated, listed(repeated), "left_semi").join(leaving, listed(leaving), "left_anti")
    one_of_each = copies.groupBy(key).agg(F.first(F.struct(*(F.col(f"`{c}`") for c in documents.columns))).alias("kept_row"))
    return single.unionByName(one_of_each.select("kept_row.*"))

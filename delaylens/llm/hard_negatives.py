"""Hard negatives for contrastive training: rows that are nearly as close to an anchor as its positives, with another label.

Both searches are threshold joins in the manner of L2AP (Anastasiu and Karypis, 2014): all pairs of an anchor and a row
whose inner product reaches the anchor's threshold. The anchors lie in an inverted index that leaves out their leading
components as long as these alone can't reach the threshold, whatever the row. Scores add up over the index; a
pair is dropped if what the left-out components can add at most isn't enough, and only the rest is scored in full.

An anchor needs its few best rows only, so thresholds start high and sink for those whose windows aren't filled.
Whatever reaches a threshold has then been seen, so the first rows of a filled window are the right ones.

Anchors meet rows in a grid of tiles, so every task has a bounded part of both, whatever the labels or vectors are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.storage import saved

# Where a window is entered, as shares of its span from the bottom: first the top fifth, at last all of it.
LEVELS = (0.8, 0.5, 0.3, 0.15, 0.0)
ANCHORS_IN_TILE = 16_384
# Components that the index adds at once, and pairs that are scored at once.
STRIDE = 8
PAIRS_AT_ONCE = 2_000_000
_NO_LIMIT = 1 << 62
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors of integers, one a row; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(size), length))
    out[np.arange(length) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def _first(found: np.ndarray, wanted: int) -> np.ndarray:
    """Of columns anchor, window, score and id, the ``wanted`` best of each anchor's window."""
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:2, 1:] != found[:2, :-1]).any(0)
    starts = np.flatnonzero(new)
    return found[:, np.arange(len(new)) - starts[np.cumsum(new) - 1] < wanted]


def _search_tile(rows: dict[str, np.ndarray], anchors: dict[str, np.ndarray], same_label: bool, wanted: int) -> np.ndarray:
    """The best rows of each window in one tile, as columns anchor, window, score and id."""
    # The index leaves out components from the first one on, so those that say least come first.
    order = np.argsort((anchors["vector"] ** 2).sum(0))
    rows, anchors = ({**side, "vector": side["vector"][:, order]} for side in (rows, anchors))
    least, most = anchors["least"], anchors["most"]
    threshold = least.min(1)
    row_norms = np.sqrt(np.cumsum(rows["vector"] ** 2, 1))
    longest = row_norms[:, -1].max()
    norms = np.sqrt(np.cumsum(anchors["vector"] ** 2, 1))
    # Half a unit covers all rounding, as scores are whole numbers.
    left_out = (norms * longest < threshold[:, None] - 0.5).sum(1)
    usable = np.flatnonzero(left_out < anchors["vector"].shape[1])
    usable = usable[np.argsort(left_out[usable], kind="stable")]
    left_out, vectors = left_out[usable], anchors["vector"][usable]
    index = np.where(np.arange(vectors.shape[1]) >= left_out[:, None], vectors, 0)
    rest_norm = np.where(left_out > 0, norms[usable, left_out - 1], 0)
    found = np.zeros((4, 0), np.int64)
    step = max(1, PAIRS_AT_ONCE // max(1, len(usable)))
    for start in range(0, len(rows["id"]) if len(usable) else 0, step):
        part = slice(start, start + step)
        part_rows = rows["vector"][part]
        score = np.zeros((len(part_rows), len(usable)))
        for place in range(0, vectors.shape[1], STRIDE):
            listed = np.searchsorted(left_out, place + STRIDE)  # anchors that index any of these components
            score[:, :listed] += part_rows[:, place : place + STRIDE] @ index[:listed, place : place + STRIDE].T
        rest = np.where(left_out > 0, row_norms[part][:, left_out - 1], 0) * rest_norm
        fits = (rows["label"][part][:, None] == anchors["label"][usable]) == same_label
        row, anchor = np.nonzero(fits & (score + rest >= threshold[usable] - 0.5))
        for at in range(0, len(row), PAIRS_AT_ONCE // 8):
            r, a = row[at : at + PAIRS_AT_ONCE // 8], anchor[at : at + PAIRS_AT_ONCE // 8]
            full = np.rint(np.einsum("ij,ij->i", part_rows[r], vectors[a])).astype(np.int64)
            r, a = r + start, usable[a]
            other = rows["id"][r] != anchors["id"][a]
            for k in range(least.shape[1]):
                ok = other & (least[a, k] <= full) & (full <= most[a, k])
                new = np.stack((a[ok], np.full(ok.sum(), k), full[ok], rows["id"][r[ok]]))
                found = _first(np.concatenate((found, new), 1), wanted)
    return found


def _tile(same_label: bool, wanted: int, length: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor", "number", "other", "score")})
        sides = [{"id": t["id"].to_numpy(), "label": t["label"].to_numpy(), "vector": _matrix(t["vector"], length)} for t in (rows, anchors)]
        windows = anchors["windows"].to_pylist()
        shape = (len(windows), max(map(len, windows)))
        least, most, number = np.full(shape, _NO_LIMIT), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for k, own in enumerate(windows):
            for j, window in enumerate(own):
                least[k, j], most[k, j], number[k, j] = window["least"], window["most"], window["number"]
        anchor, window, score, other = _search_tile(sides[0], sides[1] | {"least": least, "most": most}, same_label, wanted)
        return pa.table({"anchor": sides[1]["id"][anchor], "number": number[anchor, window], "other": other, "score": score})

    return run


def _best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, wanted: int, size: tuple[int, int, int]) -> DataFrame:
    """The ``wanted`` best rows in each window of ``anchors``: ``anchor``, ``number``, ``other``, ``score`` and ``place``."""
    n_rows, n_anchors, length = size
    # Larger tiles of rows mean fewer copies of the anchors.
    row_tiles, anchor_tiles = math.ceil(n_rows / max(1000, 4 * math.isqrt(n_rows))), math.ceil(n_anchors / ANCHORS_IN_TILE)
    all_of = lambda tiles: F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    own = lambda tiles: F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    left = rows.withColumn("row_tile", own(row_tiles)).withColumn("anchor_tile", all_of(anchor_tiles))
    right = anchors.withColumn("anchor_tile", own(anchor_tiles)).withColumn("row_tile", all_of(row_tiles))
    cells = left.groupBy("row_tile", "anchor_tile").cogroup(right.groupBy("row_tile", "anchor_tile"))
    found = cells.applyInArrow(_tile(same_label, wanted, length), "anchor long, number long, other long, score long")
    best = F.row_number().over(Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "other"))
    return found.withColumn("place", best).where(F.col("place") <= wanted)


def _search(rows: DataFrame, anchors: DataFrame, windows: DataFrame, same_label: bool, wanted: int, size: tuple[int, int]) -> DataFrame:
    """The ``wanted`` best rows with scores from ``least`` to ``most`` for each of ``windows``.

    ``windows`` has ``anchor``, ``number``, ``least``, ``most`` and ``top``, a score that its rows hardly exceed.
    """
    parts, left = [], saved(windows, "hard_negatives")
    for level in LEVELS:
        if not (n := left.select("anchor").distinct().count()):
            break
        least = F.col("least") + F.ceil((F.col("top") - F.col("least")) * level)
        now = left.groupBy("anchor").agg(F.collect_list(F.struct("number", least.alias("least"), "most")).alias("windows"))
        best = saved(_best_rows(rows, anchors.join(now.withColumnRenamed("anchor", "id"), "id"), same_label, wanted, (size[0], n, size[1])), "hard_negatives")
        full = best.where(F.col("place") == wanted).select("anchor", "number")
        parts.append(best.join(full, ["anchor", "number"], "left_semi") if level else best)
        left = saved(left.join(full, ["anchor", "number"], "left_anti"), "hard_negatives") if level else left
    found = rows.sparkSession.createDataFrame([], "anchor long, number long, other long, score long, place int")
    for part in parts:
        found = found.unionByName(part)
    return found


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Find the best ``positives`` of every anchor, and for each of them the best ``negatives``.

    ``rows`` has ``vec_id``, ``label`` (both whole numbers) and ``embedding``; ``anchor`` says which of them are anchors.
    A score is the inner product of the vectors, whose components are multiplied by ``scale`` and rounded down. Higher
    scores come first, then smaller ids. Positives are other rows with the anchor's label. Negatives have another
    label and score at least ``percent`` of the positive's score, but not more than it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. An anchor
    with fewer positives or negatives has fewer rows; positives below 0 have none. Rows take no part if their id, label
    or vector is null or the vector holds a null, infinite or undefined component. Of rows with the same id, the one
    with the smallest label and vector counts. Shorter vectors count as filled up with zeros.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    row = F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    kept = saved(kept.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*"), "hard_negatives")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, length, usual = kept.agg(F.count("*"), F.max(F.size("vector")), F.avg(norm)).first()
    if not n or not length:
        return kept.sparkSession.createDataFrame([], _RESULT)
    others = kept.drop("is_anchor")
    anchors = kept.where("is_anchor").drop("is_anchor").toDF(*others.columns)  # own columns, as the two meet later

    whole_range = anchors.select(
        F.col("id").alias("anchor"), F.lit(0).cast("long").alias("number"), F.lit(0).cast("long").alias("least"),
        F.lit(_NO_LIMIT).alias("most"), F.ceil(norm * usual).alias("top"),
    )
    near = saved(_search(others, anchors, whole_range, True, positives, (n, length)), "hard_negatives")
    below = near.select(
        "anchor", F.col("place").cast("long").alias("number"), F.ceil(F.col("score") * percent / 100).alias("least"),
        F.col("score").alias("most"), F.col("score").alias("top"),
    )
    found = _search(others, anchors, below, False, negatives, (n, length)).select(
        "anchor", "number", F.col("place").alias("rank"), F.col("other").alias("negative_id"), F.col("score").alias("negative_score")
    )
    known = near.select("anchor", F.col("place").alias("number"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

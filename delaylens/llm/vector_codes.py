"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from k-means on integer components, so results are the same however the rows are dealt. Most points
are never compared with all entries. The parts of every block of vectors lie in a metric tree made by the anchors hierarchy
(Moore, 2000), built from the middle out: far-apart points become anchors that own what is nearest to them, anchors
are split in the same way and merged upwards. Each ball of the tree knows the count and the sum of its points. A round
walks down from the root with a list of the entries that a ball may still belong to. The list gets shorter with the ball,
and as soon as one entry is left, the whole ball is added to it at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from delaylens.llm.storage import saved

# Vectors that share one tree for each part. A block of 64 components takes little more than 1 MB.
BLOCK = 4096
# Balls with so many points or fewer are not split further.
LEAF = 48
# Components stay below this after scaling, so that squared distances fit in 64 bits.
LARGEST = 1 << 28
_TREES = pa.list_(pa.struct([("row", pa.binary()), ("nodes", pa.binary())]))


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Deal points to about the square root of their number of anchors, each to the nearest."""
    owner, distance = np.zeros(len(points), int), np.sqrt(((points - points[0]) ** 2).sum(1))
    anchors = [0]
    while len(anchors) < np.sqrt(len(points)):
        new = int(distance.argmax())
        if not distance[new]:
            break
        # A point nearer to its anchor than half the way to the new one can't change hands.
        gap = np.sqrt(((points[anchors] - points[new]) ** 2).sum(1))
        may = np.flatnonzero(distance > gap[owner] / 2)
        to_new = np.sqrt(((points[may] - points[new]) ** 2).sum(1))
        nearer = to_new < distance[may]
        owner[may[nearer]], distance[may[nearer]] = len(anchors), to_new[nearer]
        anchors.append(new)
    return [np.flatnonzero(owner == k) for k in range(len(anchors))]


def _merged(balls: list[tuple], points: np.ndarray) -> tuple:
    """Join the two balls that fit in the smallest common ball, until one is left."""
    centre = np.array([points[ball[0]].mean(0) for ball in balls])
    radius = np.array([np.sqrt(((points[ball[0]] - c) ** 2).sum(1).max()) for ball, c in zip(balls, centre, strict=True)])
    size = np.sqrt(((centre[:, None] - centre) ** 2).sum(2)) + radius[:, None] + radius
    np.fill_diagonal(size, np.inf)
    balls = list(balls)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(size.argmin()), len(size))
        balls[a] = (np.concatenate((balls[a][0], balls[b][0])), balls[a], balls[b])
        members = points[balls[a][0]]
        centre[a] = members.mean(0)
        radius[a] = np.sqrt(((members - centre[a]) ** 2).sum(1).max())
        size[b], size[:, b], radius[b] = np.inf, np.inf, np.inf
        size[a] = size[:, a] = np.sqrt(((centre - centre[a]) ** 2).sum(1)) + radius + radius[a]
        size[a, a] = np.inf
    return balls[a] if len(balls) > 1 else balls[0]


def _ball(points: np.ndarray, members: np.ndarray) -> tuple:
    """The ball of ``members`` as (members, left ball, right ball), or (members,) if it isn't split."""
    parts = _anchors(points[members]) if len(members) > LEAF else []
    return _merged([_ball(points, members[part]) for part in parts], points) if len(parts) > 1 else (members,)


def _node_type(width: int) -> np.dtype:
    places = [("first", "i4"), ("last", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8")]
    return np.dtype([*places, ("centre", "f8", width), ("sum", "i8", width)])


def metric_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points and the balls over it, each a range of that order; ball 0 holds all points."""
    root = _ball(points.astype(float), np.arange(len(points)))
    nodes, stack = [], [(root, 0, -1, "")]
    while stack:
        (members, *halves), first, parent, side = stack.pop()
        node = np.zeros((), _node_type(points.shape[1]))
        own = points[members]
        node["first"], node["last"], node["left"] = first, first + len(members), -1
        node["sum"] = own.sum(0)
        node["centre"] = node["sum"] / len(members)
        node["radius"] = np.sqrt(((own - node["centre"]) ** 2).sum(1).max())
        if side:
            nodes[parent][side] = len(nodes)
        if halves:
            stack += [(halves[0], first, len(nodes), "left"), (halves[1], first + len(halves[0][0]), len(nodes), "right")]
        nodes.append(node)
    return root[0], np.array(nodes)


def nearest_entries(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> Iterator[tuple[slice | np.ndarray, np.ndarray | int, np.ndarray | None]]:
    """Walk the tree of ``points`` (in its order): yields points, their nearest entry and, for whole balls, their sum.

    Equally near entries count as the one with the lower number.
    """
    at, may = np.zeros(1, int), np.ones((1, len(entries)), bool)
    between = np.sqrt(((entries[:, None] - entries) ** 2.0).sum(2))
    while len(at):
        ball = nodes[at]
        far = np.where(may, ((ball["centre"][:, None] - entries) ** 2).sum(2), np.inf)
        best = far.argmin(1)
        # For a point of the ball, the gap between two squared distances differs from the centre's by at most this.
        reach = 2 * ball["radius"][:, None] * between[best]
        may &= far - far[np.arange(len(at)), best][:, None] <= reach * (1 + 1e-9) + 1e-6 * (1 + far)
        owned = may.sum(1) == 1
        for node, entry in zip(ball[owned], may[owned].argmax(1), strict=True):
            yield slice(node["first"], node["last"]), entry, node["sum"]
        leaf = ~owned & (ball["left"] < 0)
        if leaf.any():
            size = (ball["last"] - ball["first"])[leaf]
            rows = np.repeat(ball["first"][leaf] - np.cumsum(size) + size, size) + np.arange(size.sum())
            exact = ((points[rows][:, None] - entries) ** 2).sum(2)
            yield rows, np.where(np.repeat(may[leaf], size, 0), exact, np.iinfo(np.int64).max).argmin(1), None
        down = ~owned & ~leaf
        at = np.concatenate((ball["left"][down], ball["right"][down]))
        may = np.concatenate((may[down], may[down]))


def _pack(vector: str, scale: int, width: int, parts: int):
    """Vectors as blocks of integers with a tree for each part."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                points = _integers(batch[vector].to_pylist(), scale, width * parts)
                trees = []
                for k in range(parts):
                    order, nodes = metric_tree(points[:, k * width : (k + 1) * width])
                    trees.append({"row": order.astype(np.int32).tobytes(), "nodes": nodes.tobytes()})
                kept = pa.StructArray.from_arrays([batch[c] for c in batch.schema.names if c != vector], [c for c in batch.schema.names if c != vector])
                rows = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept)
                yield pa.RecordBatch.from_arrays([rows, pa.array([points.astype(np.int32).tobytes()]), pa.array([trees], _TREES)], ["rows", "points", "trees"])

    return run


def _integers(vectors: list[list[float]], scale: int, length: int) -> np.ndarray:
    out = np.zeros((len(vectors), length))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out = np.floor(out * scale)
    if np.abs(out).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST // scale}")
    return out.astype(np.int64)


def _unpacked(batch: pa.RecordBatch, width: int, parts: int) -> Iterator[tuple[pa.Array, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    for rows, points, trees in zip(batch["rows"], batch["points"], batch["trees"], strict=True):
        found = [(np.frombuffer(t["row"], np.int32), np.frombuffer(t["nodes"], _node_type(width))) for t in trees.as_py()]
        yield rows.values, np.frombuffer(points.as_py(), np.int32).astype(np.int64).reshape(-1, width * parts), found


def _entry_sums(codebooks: np.ndarray):
    parts, entries, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, points, trees in _unpacked(batch, width, parts):
                for k, (order, nodes) in enumerate(trees):
                    own = points[order, k * width : (k + 1) * width]
                    for rows, entry, ball_sum in nearest_entries(own, nodes, codebooks[k]):
                        np.add.at(total[k], entry, own[rows] if ball_sum is None else ball_sum)
                        np.add.at(count[k], entry, 1 if ball_sum is None else rows.stop - rows.start)
        part, entry = np.nonzero(count)
        columns = [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    return run


def _codes(codebooks: np.ndarray):
    parts, _, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kept, points, trees in _unpacked(batch, width, parts):
                code, error = np.zeros((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
                for k, (order, nodes) in enumerate(trees):
                    own = points[:, k * width : (k + 1) * width]
                    for rows, entry, _ in nearest_entries(own[order], nodes, codebooks[k]):
                        code[order[rows], k] = entry
                    error += ((own - codebooks[k][code[:, k]]) ** 2).sum(1)
                made = [pa.array([row.tobytes() for row in code], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays([*kept.flatten(), *made], [*(f.name for f in kept.type), "code", "error"])

    return run


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Replace ``vector`` by ``code`` (binary, one byte for each part) and ``error`` (squared distance to what it stands for).

    Returns the rows and the codebooks (part, entry, component). Components are multiplied by ``scale`` and rounded down.
    The codebooks start as the parts of the ``entries`` rows with the smallest ``key``, nulls last; fewer rows make fewer
    entries. Each of ``rounds`` rounds moves every entry to the mean of its points, rounded down; an entry without
    points stays. Ties go to the entry with the lower number.

    Rows are left out if their vector is null or holds a null, infinite or undefined component. Shorter vectors count
    as filled up with zeros, up to the longest and to a multiple of ``parts``. Repeated rows count each time. Components
    of ``LARGEST / scale`` or more raise an error. Columns named ``code`` or ``error`` are replaced.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code byte can name 1 to 256 entries")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & whole).drop(*{"code", "error"} - {key, vector})
    width = -(-max(1, kept.agg(F.max(F.size(vector))).first()[0] or 0) // parts)
    first = kept.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    codebooks = _integers([row[0] for row in first], scale, width * parts).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    others = [field for field in kept.schema.fields if field.name != vector]
    made = [StructField("code", BinaryType()), StructField("error", LongType())]
    if not len(first):
        return vectors.sparkSession.createDataFrame([], StructType([*others, *made])), codebooks
    tree = StructType([StructField("row", BinaryType()), StructField("nodes", BinaryType())])
    block = StructType([StructField("rows", ArrayType(StructType(others))), StructField("points", BinaryType()), StructField("trees", ArrayType(tree))])
    blocks = saved(kept.mapInArrow(_pack(vector, scale, width, parts), block), "vector_codes")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_entry_sums(codebooks), "part long, entry long, n long, sums array<long>")
        each = sums.select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
        for row in each.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            codebooks[row.part, row.entry, row.place] = row.total // row.n
    return blocks.mapInArrow(_codes(codebooks), StructType([*others, *made])), codebooks

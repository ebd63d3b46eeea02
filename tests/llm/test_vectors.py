"""Operators on embeddings, against plain computations. All rows are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens.llm.hard_negatives import mine_hard_negatives
from delaylens.llm.vector_codes import compress_vectors, metric_tree, nearest_entries

VECTORS = "vec_id long, embedding array<double>, label int, code string"


def _rows(n: int, length: int, seed: int) -> list[tuple]:
    """Clustered vectors with equal copies, and a label that mostly follows the cluster."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, length))
    rows = []
    for k in range(n):
        vector = centres[k % 6] + random.normal(size=length) * random.choice([0.0, 0.3, 1.0])
        rows.append((k, (vector / np.linalg.norm(vector)).tolist(), int(k % 6 if k % 5 else random.integers(7)), "x"))
    return rows


ODD = [
    (-5, None, 1, "x"), (-4, [0.1, None, 0.3, 0.1, 0.2, 0.2], 1, "x"), (-3, [math.nan] * 6, 1, "x"), (-2, [math.inf] + [0.1] * 5, 1, "x"),
    (900, [0.5, -0.25], None, "x"), (901, [], None, "x"), (902, [0.1] * 6, None, None),
]


def _plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int):
    """K-means on every part by comparing all points with all entries."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    length = max(len(r[1]) for r in rows)
    x = np.array([[math.floor(v * scale) for v in [*r[1], *[0] * (length - len(r[1]))]] for r in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].copy()
    near = lambda: ((x[:, None] - books[None]) ** 2).sum(3).argmin(1)
    for _ in range(rounds):
        code = near()
        for part in range(parts):
            for entry in range(len(books)):
                if len(own := x[code[:, part] == entry, part]):
                    books[entry, part] = own.sum(0) // len(own)
    code = near()
    error = ((x - books[code, np.arange(parts)]) ** 2).sum((1, 2))
    return {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(rows, code, error, strict=True)}, books.transpose(1, 0, 2)


def test_codes_equal_plain_k_means(spark):
    rows = _rows(700, 6, 1) + ODD
    got, books = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), parts=3, entries=5, rounds=4, scale=512)
    want, want_books = _plain_codes(rows, 3, 5, 4, 512)
    assert got.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (bytes(r.code), r.error) for r in got.collect()} == want
    assert (books == want_books).all()


def test_codes_of_few_rows(spark):
    rows = spark.createDataFrame(_rows(3, 4, 2), VECTORS)
    got, books = compress_vectors(rows, parts=2)
    assert books.shape == (2, 3, 2) and {r.error for r in got.collect()} == {0}
    none, _ = compress_vectors(rows.limit(0), parts=2)
    assert none.columns == got.columns and none.count() == 0
    with pytest.raises(Exception, match="must be smaller"):
        compress_vectors(spark.createDataFrame([(1, [1e9], 0, "x")], VECTORS), parts=1)


def test_most_points_are_assigned_by_whole_balls():
    random = np.random.default_rng(3)
    centres = random.integers(-3000, 3000, (8, 5))
    points = np.concatenate([c + random.integers(-40, 40, (500, 5)) for c in centres])
    order, nodes = metric_tree(points)
    assert sorted(order) == list(range(4000)) and (nodes[0]["sum"] == points.sum(0)).all()
    nearest, whole = np.full(4000, -1), 0
    for rows, entry, ball_sum in nearest_entries(points[order], nodes, centres):
        nearest[order[rows]] = entry
        if ball_sum is not None:
            assert (ball_sum == points[order[rows]].sum(0)).all()
            whole += rows.stop - rows.start
    assert (nearest == ((points[:, None] - centres) ** 2).sum(2).argmin(1)).all() and whole > 3500


def _plain_negatives(rows: list[tuple], is_anchor, positives: int, negatives: int) -> set[tuple]:
    length = max(len(r[1] or []) for r in rows)
    use = [(r[0], [math.floor(v * 256) for v in [*r[1], *[0] * (length - len(r[1]))]], r[2]) for r in rows if r[1] is not None and r[2] is not None and all(v is not None and math.isfinite(v) for v in r[1])]
    out = set()
    for a, x, label in (r for r in use if is_anchor(r[0])):
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), other, its) for other, y, its in use if other != a)
        for score, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
            out |= {(a, positive, rank, other, -score, -own) for rank, (own, other, _) in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("length", [3, 20])
def test_negatives_match_a_plain_search(spark, length):
    """Short vectors also have negative scores and many ties."""
    rows = _rows(400, length, length) + ODD + [(1000, [-v for v in _rows(1, length, length)[0][1]], 0, "x"), (1001, [0.0] * length, 55, "x"), (1010, [0.3] * length, 56, "x")]
    frame = spark.createDataFrame(rows, VECTORS)
    got = mine_hard_negatives(frame.repartition(5), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert set(map(tuple, got.collect())) == _plain_negatives(rows, lambda k: k % 10 == 0, 3, 4)
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(None).cast("boolean")).count() == 0


def test_repeated_rows_count_once_as_partners(spark):
    rows = _rows(60, 8, 9)
    once, twice = (spark.createDataFrame(r, VECTORS) for r in (rows, rows + rows))
    assert set(mine_hard_negatives(once, F.col("vec_id") < 5).collect()) == set(mine_hard_negatives(twice, F.col("vec_id") < 5).collect())

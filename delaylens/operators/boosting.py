"""Gradient-boosted trees for tables of any length.

Features are binned once, by counts of all rows, and several features share one small number (a cell), so a row takes
few bytes and stays in memory between the rounds. For each level of a tree, every task sums the gradients of its rows by
cell; only these sums leave the tasks. Gradients are whole numbers, so the sums, and with them the trees, are the same
for any order and partitioning of the rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Features share cells as long as there are no more than this many.
CELLS = 1 << 13
ROWS_PER_BLOCK = 1 << 16
# Gradients count in steps of 1 / STEPS. Sums of 2**33 rows are still exact.
STEPS = 1 << 20
# Added to the weight of every leaf, so that leaves of few rows don't get extreme values.
SHRINKAGE = 1.0
# After so many rounds, scores start anew from the binned rows, which bounds what a lost executor costs.
ROUNDS_KEPT = 50


@dataclass
class Bins:
    """The bins of each feature, and the group of features and the step with which it counts in the group's cells."""

    edges: list[np.ndarray]

    def __post_init__(self):
        self.sizes = [len(e) + 1 for e in self.edges]
        self.groups, self.cells = [], []
        for f in sorted(range(len(self.sizes)), key=lambda f: -self.sizes[f]):
            fits = [g for g, n in enumerate(self.cells) if n * self.sizes[f] <= CELLS]
            if not fits:
                self.groups.append([]), self.cells.append(1)
            g = fits[0] if fits else -1
            self.groups[g].append(f)
            self.cells[g] *= self.sizes[f]

    def codes(self, x: np.ndarray) -> np.ndarray:
        """The cell of every row of ``x`` in each group."""
        out = np.zeros((len(self.groups), len(x)), np.uint16)
        for g, group in enumerate(self.groups):
            for f in group:
                out[g] = out[g] * self.sizes[f] + np.searchsorted(self.edges[f], x[:, f], "right").astype(np.uint16)
        return out

    def bin_of_cell(self, f: int) -> tuple[int, np.ndarray]:
        """The group of feature ``f`` and its bin in each cell there."""
        g = next(g for g, group in enumerate(self.groups) if f in group)
        later = self.groups[g][self.groups[g].index(f) + 1 :]
        return g, np.arange(self.cells[g]) // int(np.prod([self.sizes[k] for k in later], dtype=int)) % self.sizes[f]

    def by_feature(self, sums: list[np.ndarray]) -> np.ndarray:
        """Sums by node and cell of each group, as sums by node, feature and bin."""
        out = np.zeros((len(sums[0]), len(self.sizes), BINS))
        for group, of_group in zip(self.groups, sums, strict=True):
            cube = of_group.reshape(-1, *[self.sizes[f] for f in group])
            for axis, f in enumerate(group, 1):
                out[:, f, : self.sizes[f]] = cube.sum(tuple(a for a in range(1, cube.ndim) if a != axis))
        return out


@dataclass
class Tree:
    """A complete tree: a row goes right at a node if its bin of the node's ``feature`` is above ``cut``."""

    feature: list[int]
    cut: list[int]
    value: list[float]

    def tables(self, bins: Bins) -> list[np.ndarray | None]:
        """For each group, the nodes at which the rows of a cell go right, as bits."""
        out: list[np.ndarray | None] = [None] * len(bins.groups)
        for node, (f, cut) in enumerate(zip(self.feature, self.cut, strict=True)):
            g, of_cell = bins.bin_of_cell(f)
            right = (of_cell > cut).astype(np.uint64) << np.uint64(node)
            out[g] = right if out[g] is None else out[g] | right
        return out


def _places(codes: np.ndarray, tables: list[np.ndarray | None], depth: int) -> np.ndarray:
    """The place of each row among the nodes of the level ``depth``, from left to right."""
    place = np.zeros(codes.shape[1], np.int64)
    if depth:
        right = np.zeros(codes.shape[1], np.uint64)
        for table, cells in zip(tables, codes, strict=True):
            if table is not None:
                right |= np.take(table, cells)
        right = right.view(np.int64)
        for level in range(depth):
            place = 2 * place + (right >> (place + (2**level - 1)) & 1)
    return place


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels in blocks of about ROWS_PER_BLOCK rows."""
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append((batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1), batch["label"].to_numpy()))
            rows += batch.num_rows
        if rows >= ROWS_PER_BLOCK:
            yield tuple(np.concatenate(part) for part in zip(*held, strict=True))
            held, rows = [], 0
    if held:
        yield tuple(np.concatenate(part) for part in zip(*held, strict=True))


def fit_bins(rows: DataFrame, features: int) -> Bins:
    """Up to BINS bins for each feature, with about as many rows each.

    All rows are counted by their distance from the least value, with 7 binary digits after the first."""
    least = rows.agg(*[F.min(F.col("features")[f]) for f in range(features)]).first()
    least = np.array([0.0 if v is None else v for v in least])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((features, 1 << 15), np.int64)
        for x, _ in _matrices(batches):
            steps = (x - least).astype(np.float32).view(np.uint32) >> 16
            for f in range(features):
                counts[f] += np.bincount(steps[:, f], minlength=1 << 15)
        feature, step = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(step), pa.array(counts[feature, step])], ["feature", "step", "n"])

    found = rows.select("features", "label").mapInArrow(count, "feature long, step long, n long")
    found = found.groupBy("feature", "step").agg(F.sum("n").alias("n")).orderBy("feature", "step").toArrow()
    feature, step, n = (found[c].to_numpy() for c in ("feature", "step", "n"))
    values = (step.astype(np.uint32) << 16).view(np.float32).astype(float)
    edges = []
    for f in range(features):
        value, below = values[feature == f], np.cumsum(n[feature == f])
        cuts = np.arange(len(value) - 1)
        if len(value) > BINS:
            cuts = np.unique(np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS))
            cuts = cuts[cuts < len(value) - 1]
        edges.append(least[f] + (value[cuts] + value[cuts + 1]) / 2 if len(cuts) else np.zeros(0))
    return Bins(edges)


def _binned(rows: DataFrame, bins: Bins, start: float, tasks: int) -> RDD:
    """Blocks of rows: their cells, labels and scores."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, label in _matrices(batches):
            packed = [[bins.codes(x).tobytes()], [label.astype(np.uint8).tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(p, pa.binary()) for p in packed], ["codes", "label"])

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        label = np.frombuffer(row.label, np.uint8)
        return np.frombuffer(row.codes, np.uint16).reshape(-1, len(label)), label, np.full(len(label), start, np.float32)

    packed = rows.select("features", "label").mapInArrow(pack, "codes binary, label binary").rdd
    return packed.map(unpack).coalesce(tasks)


def _with_trees(blocks: RDD, bins: Bins, trees: list[Tree], depth: int) -> RDD:
    """``blocks`` with the values of ``trees`` added to the scores."""

    def add(part: Iterable) -> Iterator:
        tables = [tree.tables(bins) for tree in trees]
        for codes, label, score in part:
            for tree, table in zip(trees, tables, strict=True):
                score = score + np.array(tree.value, np.float32)[_places(codes, table, depth)]
            yield codes, label, score

    return blocks.mapPartitions(add)


def _sums(blocks: RDD, bins: Bins, tree: Tree, depth: int) -> np.ndarray:
    """Gradients and weights, summed by node of the level ``depth``, feature and bin."""

    def add(part: Iterable) -> Iterator[np.ndarray]:
        tables = tree.tables(bins)
        sums = [[np.zeros(cells << depth) for cells in bins.cells] for _ in range(2)]
        for codes, label, score in part:
            chance = 1 / (1 + np.exp(-score))
            steps = [np.rint(v * np.float32(STEPS)).astype(float) for v in (chance - label, chance * (1 - chance))]
            place = _places(codes, tables, depth)
            for g, cells in enumerate(bins.cells):
                at = place * cells + codes[g]
                for total, values in zip(sums, steps, strict=True):
                    total[g] += np.bincount(at, values, cells << depth)
        yield np.stack([bins.by_feature([s.reshape(1 << depth, -1) for s in of_all]) for of_all in sums])

    return blocks.mapPartitions(add).reduce(np.add) / STEPS


def _best_splits(sums: np.ndarray) -> tuple[list[int], list[int], list[float], np.ndarray]:
    """For each node the feature and last bin on the left of the best split, its gain, and the values of both sides.

    Without a useful split all rows go left."""
    gradient, weight = sums
    left_g, left_w = gradient.cumsum(2), weight.cumsum(2)
    all_g, all_w = left_g[:, :, -1:], left_w[:, :, -1:]
    worth = lambda g, w: g * g / (w + SHRINKAGE)
    gain = worth(left_g, left_w) + worth(all_g - left_g, all_w - left_w) - worth(all_g, all_w)
    gain = gain.reshape(len(gain), -1)
    best = gain.argmax(1)
    node = np.arange(len(best))
    most = gain[node, best]
    best = np.where(most > 1e-9, best, BINS - 1)
    g, w = (v.reshape(len(v), -1)[node, best] for v in (left_g, left_w))
    sides = np.stack([-g / (w + SHRINKAGE), -(all_g[:, 0, 0] - g) / (all_w[:, 0, 0] - w + SHRINKAGE)], 1)
    return (best // BINS).tolist(), (best % BINS).tolist(), np.maximum(most, 0).tolist(), sides.ravel()


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees. ``transform`` adds ``delay_probability`` to rows with ``features``."""

    fitted = Param(Params._dummy(), "fitted", "bins, trees and gains as JSON")

    def _transform(self, df: DataFrame) -> DataFrame:
        fitted = json.loads(self.getOrDefault("fitted"))

        @F.arrow_udf("double")
        def chance(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bins = Bins([np.array(e) for e in fitted["edges"]])
            trees = [Tree(*t) for t in fitted["trees"]]
            tables = [tree.tables(bins) for tree in trees]
            for part in parts:
                codes = bins.codes(part.flatten().to_numpy().reshape(len(part), len(bins.edges)))
                score = np.full(len(part), fitted["start"])
                for tree, table in zip(trees, tables, strict=True):
                    score += np.array(tree.value)[_places(codes, table, fitted["depth"])]
                yield pa.array(1 / (1 + np.exp(-score)))

        return df.withColumn("delay_probability", chance("features"))

    @property
    def importances(self) -> np.ndarray:
        """The share of each feature in the gains of all splits."""
        gains = np.array(json.loads(self.getOrDefault("fitted"))["gains"])
        return gains / (gains.sum() or 1.0)


def fit_boosted_trees(rows: DataFrame, features: int, rounds: int, depth: int, rate: float, tasks: int) -> BoostedTrees:
    """Fit ``rounds`` trees of up to 6 levels to ``rows`` (``features``, an array of so many numbers, and ``label``, 0 or 1).

    Loss is logistic. The rows are kept in up to ``tasks`` partitions."""
    if not 1 <= depth <= 6:
        raise ValueError(f"trees have 1 to 6 levels, not {depth}")
    n, late = rows.agg(F.count("label"), F.sum("label")).first()
    share = ((late or 0) + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    bins = fit_bins(rows, features)
    binned = _binned(rows, bins, start, tasks).persist(StorageLevel.MEMORY_AND_DISK)
    trees, gains, blocks, before = [], np.zeros(features), binned, binned
    for done in range(rounds if n else 0):
        tree = Tree([], [], [])
        for level in range(depth):
            feature, cut, gain, values = _best_splits(_sums(blocks, bins, tree, level))
            if level == 0 and before is not binned:
                before.unpersist()  # the new scores have been made from these
            tree = Tree(tree.feature + feature, tree.cut + cut, (rate * values).tolist())
            np.add.at(gains, feature, gain)
        trees.append(tree)
        afresh = (done + 1) % ROUNDS_KEPT == 0
        before, blocks = blocks, _with_trees(binned if afresh else blocks, bins, trees if afresh else [tree], depth)
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
    for kept in (before, blocks, binned):
        kept.unpersist()
    fitted = {
        "edges": [e.tolist() for e in bins.edges], "start": start, "depth": depth, "gains": gains.tolist(),
        "trees": [[t.feature, t.cut, t.value] for t in trees],
    }
    model = BoostedTrees()
    return model._set(fitted=json.dumps(fitted))

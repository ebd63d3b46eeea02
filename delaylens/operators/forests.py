"""Random forests for tables of any length.

Rows are binned once and take few bytes, so they stay in memory while the trees grow. For each level, every task sums the
rows and targets of its part by node, candidate feature and bin, for many trees at a time. The sums are added up and searched
for the best splits tree by tree, across the cluster. They are whole numbers, and a row's place in the bootstrap samples
follows from its key, so the trees are the same for any order and partitioning of the rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import e, factorial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.boosting import BINS, Bins, fit_bins

ROWS_PER_BLOCK = 1 << 15
# More than a block's rows can count together.
DIGITS = 1 << 19
# How often a bootstrap sample holds a row, by 16 random bits: a Poisson distribution with mean 1.
_TIMES = np.searchsorted(np.cumsum([1 / (e * factorial(k)) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


@dataclass
class Tree:
    """A complete tree, level by level: a row goes right at a node if its bin of the node's ``feature`` is above ``cut``."""

    feature: list[np.ndarray]
    cut: list[np.ndarray]
    value: np.ndarray

    def places(self, flat: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The place among the nodes of the last level of the rows whose bins begin at ``first`` in ``flat``."""
        place = np.zeros(len(first), np.int64)
        for feature, cut in zip(self.feature, self.cut, strict=True):
            right = flat[first + feature[place]] > cut[place]
            place += place
            place += right
        return place


def _codes(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value, row by row."""
    return np.stack([np.searchsorted(at, x[:, f], "right").astype(np.uint8) for f, at in enumerate(edges)], 1)


def binned_rows(rows: DataFrame, bins: Bins, tasks: int) -> RDD:
    """Blocks of ``rows`` (``features``, a whole number ``label`` and a random ``key``): their bins, labels and keys."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, ROWS_PER_BLOCK) for k in range(0, batch.num_rows, ROWS_PER_BLOCK)):
                x = part["features"].flatten().to_numpy().reshape(part.num_rows, -1)
                packed = _codes(x, bins.edges), part["label"].to_numpy().astype(np.int32), part["key"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in packed], ["codes", "label", "key"])

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(row.codes, np.uint8), np.frombuffer(row.label, np.int32), np.frombuffer(row.key, np.uint64)

    return rows.select("features", "label", "key").mapInArrow(pack, "codes binary, label binary, key binary").rdd.map(unpack).coalesce(tasks)


def _level_sums(part: Iterable, trees: list[Tree], draws: np.ndarray, tried: list[np.ndarray], features: int) -> Iterator:
    """For each tree, drawn rows and their labels summed by node, candidate feature and bin."""
    nodes, candidates = tried[0].shape
    sums = np.zeros((len(trees), 2, candidates, nodes * BINS), np.int64)
    for flat, label, key in part:
        # Both sums are taken at once, in the higher and lower digits of a number, unless labels are too large for that.
        together = np.abs(label).max(initial=0) < 1 << 15
        for k, tree in enumerate(trees):
            times = _TIMES[((key * draws[k]) >> np.uint64(48)).view(np.int64)]
            drawn = np.flatnonzero(times > 0)
            times, first = times[drawn], drawn * features
            place, labels = tree.places(flat, first), times * label[drawn]
            counted = times + labels * DIGITS if together else times
            for c in range(candidates):
                cell = flat[first + tried[k][:, c][place]] + place * BINS
                found = np.bincount(cell, counted, nodes * BINS).astype(np.int64)
                if together:
                    of_labels = found // DIGITS
                    found -= of_labels * DIGITS
                else:
                    of_labels = np.bincount(cell, labels, nodes * BINS).astype(np.int64)
                sums[k, 0, c] += found
                sums[k, 1, c] += of_labels
    for k, of_tree in enumerate(sums):
        yield k, of_tree.reshape(2, candidates, nodes, BINS).swapaxes(1, 2)


def _best_splits(sums: np.ndarray, tried: np.ndarray, weights: tuple[float, float]) -> tuple[np.ndarray, ...]:
    """For each node the feature and last bin on the left of the best split, its gain, and the mean labels of both sides.

    A row counts with the first of ``weights`` if its label is 0, or else with the second. Without a useful split all rows
    go left."""
    rows, labels = sums.astype(float)
    total = (weights[1] * labels).cumsum(2)
    # With equal weights, labels may be any numbers.
    weight = (weights[0] * rows + (weights[1] - weights[0]) * labels).cumsum(2)
    worth = lambda s, w: np.divide(s * s, w, out=np.zeros_like(s), where=w > 0)
    all_total, all_weight = total[:, :, -1:], weight[:, :, -1:]
    gain = worth(total, weight) + worth(all_total - total, all_weight - weight) - worth(all_total, all_weight)
    # A side without rows gains nothing, whatever rounding leaves there.
    left = rows.cumsum(2)
    gain = np.where((left > 0) & (left < left[:, :, -1:]), gain, 0).reshape(len(gain), -1)
    best, node = gain.argmax(1), np.arange(len(gain))
    most = gain[node, best]
    useful = most > 1e-9 * np.maximum(all_weight[:, 0, 0], 1)
    mean = lambda s, w: np.divide(s, w, out=np.zeros_like(s), where=w > 0)
    s, w = (v.reshape(len(v), -1)[node, best] for v in (total, weight))
    s, w = np.where(useful, s, all_total[:, 0, 0]), np.where(useful, w, all_weight[:, 0, 0])
    sides = np.stack([mean(s, w), np.where(useful, mean(all_total[:, 0, 0] - s, all_weight[:, 0, 0] - w), mean(s, w))], 1)
    cut = np.where(useful, best % BINS, BINS - 1)
    return tried[node, best // BINS], cut, np.where(useful, most, 0), sides.ravel()


def grow_forest(
    blocks: RDD, bins: Bins, trees: int, depth: int, candidates: int, seed: int, weights: tuple[float, float], output: str
) -> Forest:
    """Grow ``trees`` trees of ``depth`` levels on bootstrap samples of ``blocks``, with so many features tried for each split."""
    features, rng = len(bins.edges), np.random.default_rng(seed)
    draws = rng.integers(1 << 63, size=trees, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    grown, gains = [Tree([], [], np.zeros(1)) for _ in range(trees)], np.zeros((trees, features))
    for level in range(depth):
        tried = [rng.random((1 << level, features)).argsort(1)[:, :candidates] for _ in range(trees)]
        sums = blocks.mapPartitions(lambda part: _level_sums(part, grown, draws, tried, features))
        splits = sums.reduceByKey(np.add, min(trees, blocks.getNumPartitions())).map(lambda found: (found[0], _best_splits(found[1], tried[found[0]], weights)))
        found = dict(splits.collect())
        grown = [Tree([*t.feature, found[k][0]], [*t.cut, found[k][1]], found[k][3]) for k, t in enumerate(grown)] if found else grown
        for k, (feature, _, gain, _) in found.items():
            np.add.at(gains[k], feature, gain)
    shares = gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)
    fitted = {
        "edges": [at.tolist() for at in bins.edges], "output": output, "importances": shares.mean(0).tolist(),
        "trees": [[[f.tolist() for f in t.feature], [c.tolist() for c in t.cut], t.value.tolist()] for t in grown],
    }
    return Forest()._set(fitted=json.dumps(fitted))


class Forest(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees. ``transform`` adds the mean of their values to rows with ``features``, as the column ``output``."""

    fitted = Param(Params._dummy(), "fitted", "bins, trees and importances as JSON")

    def _read(self) -> dict:
        return json.loads(self.getOrDefault("fitted"))

    def _transform(self, df: DataFrame) -> DataFrame:
        fitted = self._read()

        @F.arrow_udf("double")
        def mean(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            edges = [np.array(at) for at in fitted["edges"]]
            trees = [Tree([np.array(f) for f in feature], [np.array(c) for c in cut], np.array(value)) for feature, cut, value in fitted["trees"]]
            for part in parts:
                codes = _codes(part.flatten().to_numpy().reshape(len(part), len(edges)), edges)
                flat, first = codes.ravel(), np.arange(len(part)) * len(edges)
                total = np.zeros(len(part))
                for tree in trees:
                    total += tree.value[tree.places(flat, first)]
                yield pa.array(total / len(trees))

        return df.withColumn(fitted["output"], mean("features"))

    @property
    def getNumTrees(self) -> int:
        return len(self._read()["trees"])

    @property
    def importances(self) -> np.ndarray:
        """The share of each feature in the gains of all splits, as a mean over the trees."""
        return np.array(self._read()["importances"])


def joined(parts: list[Forest], output: str) -> Forest:
    """One forest with the trees of all ``parts``, which have the same bins. It scores rows in one pass."""
    read = [part._read() for part in parts]
    trees = [tree for part in read for tree in part["trees"]]
    importances = sum(part.importances * (len(found["trees"]) / len(trees)) for part, found in zip(parts, read, strict=True))
    fitted = {"edges": read[0]["edges"], "output": output, "importances": importances.tolist(), "trees": trees}
    return Forest()._set(fitted=json.dumps(fitted))

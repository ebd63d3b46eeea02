"""Toxicity scores from subword bags: character n-gram vectors, averaged and fed to a linear softmax.

Words are seen only through their n-grams, so a misspelt insult shares most of its vectors with the known one. Vectors and
softmax are trained together. Each n-gram counts once per text, and the average is weighted by how much an n-gram tells
about the label, as a few telling words would drown in a long text otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from delaylens.llm.languages import gram_hashes, word_pieces
from delaylens.llm.words import chunks

GRAM_BYTES = (3, 5, 7)
BUCKET_BITS = 19
DIMENSIONS = 8
EPOCHS = 8
BATCH = 64
RATE = 2.0
# N-grams weigh nothing if they are in fewer labelled texts, or if their squared deviation (in standard
# deviations) from the usual share of toxic texts is no more than many n-grams reach by chance.
FEWEST_TEXTS = 4
CHANCE_DEVIATION = 16.0
# Added to the sum of weights, so that one weak n-gram does not decide about a text.
WEIGHT_BASE = 20.0


def subword_bags(data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of all texts, one text after the other, and where each text's begin."""
    pairs = np.zeros(0, np.int64)
    for piece in word_pieces(data, text_at):
        hashes, text = gram_hashes(*piece, GRAM_BYTES)
        pairs = np.sort(np.append(pairs, (text << BUCKET_BITS) | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)))
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    return pairs & ((1 << BUCKET_BITS) - 1), np.searchsorted(pairs >> BUCKET_BITS, np.arange(len(text_at)))


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for texts without any."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)))
    return total[at[1:]] - total[at[:-1]]


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


@dataclass
class SubwordModel:
    """``effect`` is each bucket's vector times the difference of both softmax rows; ``weight`` its share in the average."""

    weight: np.ndarray
    effect: np.ndarray
    bias: float

    def logits(self, buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
        weight = self.weight[buckets]
        return _sums(weight * self.effect[buckets], at) / (_sums(weight, at) + WEIGHT_BASE) + self.bias


def _telling(buckets: np.ndarray, at: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """The weight of each bucket: how far its texts' labels are from the usual share of ones, beyond chance."""
    texts = np.bincount(buckets, minlength=1 << BUCKET_BITS)
    ones = np.bincount(buckets[np.repeat(labels > 0, np.diff(at))], minlength=1 << BUCKET_BITS)
    deviation = (ones - texts * share) ** 2 / np.maximum(texts * share * (1 - share), 1e-9)
    return np.where(texts >= FEWEST_TEXTS, np.maximum(deviation - CHANCE_DEVIATION, 0), 0)


def fit_subwords(buckets: np.ndarray, at: np.ndarray, labels: np.ndarray, seed: int = 0) -> SubwordModel:
    """Train on the bags of labelled texts (0 or 1); a tenth of them only sets the scale of the scores."""
    size, n = 1 << BUCKET_BITS, len(labels)
    share = (labels.sum() + 1) / (n + 2)
    bias = float(np.log(share / (1 - share)))
    weight = _telling(buckets, at, labels, share)
    if len(np.unique(labels)) < 2:
        return SubwordModel(weight, np.zeros(size), bias)
    # The rest only needs the few n-grams that weigh something.
    kept = weight[buckets] > 0
    at = np.concatenate(([0], np.cumsum(kept, dtype=np.int64)))[at]
    buckets = buckets[kept]
    random = np.random.default_rng(seed)
    vectors, output = random.normal(0, 0.1, (size, DIMENSIONS)), random.normal(0, 0.5, DIMENSIONS)
    seen, output_seen, rows = np.full(size, 1e-8), np.full(DIMENSIONS, 1e-8), np.flatnonzero(np.diff(at))
    random.shuffle(rows)
    apart, rows = rows[: len(rows) // 10], rows[len(rows) // 10 :]
    for _ in range(EPOCHS):
        random.shuffle(rows)
        for first in range(0, len(rows), BATCH):
            batch = rows[first : first + BATCH]
            counts = at[batch + 1] - at[batch]
            here = np.concatenate([buckets[at[row] : at[row + 1]] for row in batch])
            starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
            part = weight[here] / np.repeat(np.add.reduceat(weight[here], starts) + WEIGHT_BASE, counts)
            mean = np.add.reduceat(vectors[here] * part[:, None], starts)
            error = _chance(mean @ output + bias) - labels[batch]
            distinct, place = np.unique(here, return_inverse=True)
            slope, output_slope = np.bincount(place, np.repeat(error, counts) * part), error @ mean / len(batch)
            seen[distinct] += slope**2
            output_seen += output_slope**2
            vectors[distinct] -= 0.1 * RATE * (slope / np.sqrt(seen[distinct]))[:, None] * output
            output -= 0.1 * RATE * output_slope / np.sqrt(output_seen)
            bias -= 0.1 * float(error.mean())
    model = SubwordModel(weight, vectors @ output, bias)
    model = _rescaled(model, model.logits(buckets, at)[apart], labels[apart])
    return SubwordModel(model.weight.astype(np.float32), model.effect.astype(np.float32), model.bias)


def _rescaled(model: SubwordModel, logits: np.ndarray, labels: np.ndarray) -> SubwordModel:
    """Stretch and shift the scores so that they are chances on texts that the vectors were not trained on."""
    if len(np.unique(labels)) < 2:
        return model
    x, line = np.stack([logits, np.ones(len(logits))], 1), np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps; the small penalty keeps perfectly parted classes finite
        chance = _chance(x @ line)
        slope = x.T @ (chance - labels) + 0.01 * (line - [1.0, 0.0])
        line -= np.linalg.solve((x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + 0.01 * np.eye(2), slope)
    if not np.isfinite(line).all() or line[0] <= 0:
        return model
    return SubwordModel(model.weight, model.effect * line[0], model.bias * line[0] + line[1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> SubwordModel:
    """Fit a model on about ``most_rows`` rows of ``documents`` that have a non-null ``toxic`` in ``labels``.

    The rows are picked by a hash of doc_id. Their n-gram buckets reach the driver, about 5 KB for a usual text.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = documents.select("doc_id", "text").join(labels, "doc_id")
    share = min(1.0, most_rows / max(1, labels.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for _, data, text_at in chunks(batch["text"]):
                buckets, at = subword_bags(data, text_at)
                part, first = batch.slice(first, len(at) - 1), first + len(at) - 1
                lists = pa.ListArray.from_arrays(at.astype(np.int32), buckets.astype(np.int32))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), part["toxic"].cast(pa.int32()), lists], ["doc_id", "toxic", "bag"])

    rows = sample.mapInArrow(bags, "doc_id long, toxic int, bag array<int>").orderBy("doc_id").toArrow()
    found = [column.combine_chunks() for column in (rows["toxic"], rows["bag"])] if rows.num_rows else [pa.array([], pa.int32()), pa.array([], pa.list_(pa.int32()))]
    at = np.concatenate(([0], np.cumsum(found[1].value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    return fit_subwords(found[1].flatten().to_numpy(), at, found[0].to_numpy().astype(float))


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that the whole ``text`` is toxic, to ``documents``.

    Null texts and texts without n-grams get the score of a text about which nothing is known. A column called
    ``score`` is replaced.
    """
    documents = documents.drop("score")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [model.logits(*subword_bags(data, at)) for _, data, at in chunks(batch["text"])]
            scores = _chance(np.concatenate([np.zeros(0), *logits]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return documents.mapInArrow(score, StructType([*documents.schema, StructField("score", DoubleType())]))

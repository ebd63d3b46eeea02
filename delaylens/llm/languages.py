"""Language identification with one Bloom filter table for all languages.

Every slot of the table is a bit mask with one bit for each language, in words of 64. An n-gram that is typical of a language sets that
language's bit in a few slots, and the AND of the same slots later returns all languages that contain the n-gram.
Of a text's n-grams, the share found in each language is counted, corrected for the share that a filter returns by
chance, and the language with the highest share is the answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from delaylens.llm.words import CHUNK_BYTES, chunks, mix

UNKNOWN = "und"
GRAM_BYTES = (3, 4)
SLOT_BITS = 20
HASHES = 3
WORD = 64
# Judging takes over 100 bytes for each byte of text at a time, in every task.
PIECE_BYTES = CHUNK_BYTES // 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, punctuation and white space part words; bytes of other scripts and accents are letters here.
_BREAK = np.array([not (97 <= b <= 122 or b >= 128) for b in range(256)])


def gram_hashes(data: np.ndarray, text_at: np.ndarray, sizes: tuple[int, ...] = GRAM_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of bytes within words, word edges included, and the text each is from.

    ``sizes`` are the lengths of the runs, up to 8 bytes. A-Z count as a-z.
    """
    folded = _LOWER[data]
    folded[_BREAK[folded]] = 32
    text = np.repeat(np.arange(len(text_at) - 1), np.diff(text_at))
    code, hashes, owners = folded.astype(np.uint64), [], []
    run, broken = code, np.concatenate(([0], np.cumsum(folded == 32)))
    for n in range(2, max(sizes) + 1):
        if len(data) < n:
            break
        run = (run[:-1] << np.uint64(8)) | code[n - 1 :]
        if n in sizes:
            # Only the first and the last byte may lie outside the word, and all bytes are from one text.
            count = broken[n - 1 : -1] - broken[1 : len(broken) - n + 1]
            good = np.flatnonzero((count == 0) & (text[n - 1 :] == text[: len(text) - n + 1]))
            hashes.append(run[good])
            owners.append(text[good])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mix(np.concatenate(hashes)), np.concatenate(owners)


def word_pieces(data: np.ndarray, text_at: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text of more than ``size`` bytes between words; shorter texts stay together.

    Neighbours share the byte between them, so each run of bytes that ``gram_hashes`` takes lies in one piece.
    """
    if len(text_at) != 2 or len(data) <= size:
        yield data, text_at
        return
    breaks, first = np.flatnonzero(_BREAK[_LOWER[data]]), 0
    while first < len(data) - 1:
        after = np.searchsorted(breaks, first + size)
        last = int(breaks[after]) if after < len(breaks) else len(data) - 1
        yield data[first : last + 1], np.array([0, last + 1 - first])
        first = last


@dataclass
class LanguageFilter:
    """A Bloom filter table whose slots hold one bit for each language."""

    names: list[str]
    slots: np.ndarray
    chance: np.ndarray  # share of unknown n-grams that each language returns

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilter:
        names = sorted(grams)
        slots = np.zeros((-(-len(names) // WORD), 1 << SLOT_BITS), np.uint64)
        for k, name in enumerate(names):
            for at in _slots(grams[name]):
                slots[k // WORD, at] |= np.uint64(1 << k % WORD)
        filled = [(slots[k // WORD] >> np.uint64(k % WORD) & np.uint64(1)).mean() for k in range(len(names))]
        return LanguageFilter(names, slots, np.array(filled) ** HASHES)

    def shares(self, data: np.ndarray, text_at: np.ndarray) -> np.ndarray:
        """Of each text's n-grams, the share that each language contains, without chance finds."""
        n = len(text_at) - 1
        total, hits = np.zeros(n), np.zeros((n, len(self.names)))
        for piece, at_piece in word_pieces(data, text_at, PIECE_BYTES):
            hashes, text = gram_hashes(piece, at_piece)
            found = np.full((len(self.slots), len(hashes)), np.uint64(0xFFFFFFFFFFFFFFFF))
            for at in _slots(hashes):
                found &= self.slots[:, at]
            total += np.bincount(text, minlength=n)
            for k in range(len(self.names)):
                hits[:, k] += np.bincount(text, (found[k // WORD] >> np.uint64(k % WORD)) & np.uint64(1), n)
        found_share = hits / np.maximum(total, 1)[:, None]
        return np.clip((found_share - self.chance) / (1 - self.chance), 0, 1)


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield ((hashes >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _gram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for piece in (piece for _, data, text_at in chunks(texts) for piece in word_pieces(data, text_at)):
                grams, counts = np.unique(gram_hashes(*piece)[0], return_counts=True)
                columns = [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, rows_per_language: int = 2_000, grams_per_language: int = 20_000) -> LanguageFilter:
    """Fit a filter on non-null ``text`` and ``lang``. Without any labelled row, it knows no language.

    Of each language, about ``rows_per_language`` rows are used, picked by a hash of the text, or all if it has fewer, so a
    rare language is learned however large the table is. The ``grams_per_language`` most frequent n-grams of each enter the
    filter.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    # One row for each language, of which the filter on the driver holds far more.
    sizes = F.broadcast(labelled.groupBy("lang").agg((F.lit(rows_per_language) / F.count("*")).alias("share")))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(sizes, "lang").where(place < F.col("share")).select("text", "lang")
    counts = sample.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= grams_per_language).groupBy("lang").agg(F.collect_list("gram"))
    grams = {row[0]: np.array(row[1], np.int64).view(np.uint64) for row in ranked.collect()}
    return LanguageFilter.build(grams)


def predict_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``documents``, judging the whole ``text`` and nothing else.

    Null texts and texts without a letter are UNKNOWN with score 0. If several languages are equally likely, the first by
    name is taken. Columns of ``documents`` called ``lang_pred`` or ``score`` are replaced.
    """
    documents = documents.drop("lang_pred", "score")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.names, UNKNOWN], object)
        for batch in batches:
            shares = [model.shares(data, at) for _, data, at in chunks(batch["text"], PIECE_BYTES)]
            share = np.concatenate(shares) if shares else np.zeros((0, len(model.names)))
            share = np.pad(share, ((0, 0), (0, 1)))  # the last column stands for UNKNOWN
            best = share[:, :-1].argmax(1) if model.names else np.zeros(len(share), np.int64)
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.where(letters, best, len(model.names))
            columns = [*batch.columns, pa.array(names[best], pa.string()), pa.array(share[np.arange(len(best)), best])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*documents.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return documents.mapInArrow(predict, schema)

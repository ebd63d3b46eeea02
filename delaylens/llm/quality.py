"""Quality rules for documents: fixed limits on text statistics, then boosted trees over the same statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from delaylens.llm.boosted_trees import FlatTrees, fit_trees
from delaylens.llm.words import Words, mix, split_words, windows

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_distinct_words", "n_stops"]
# The trees see shares of these counts. More symbols, repeats and shouting never raise a score.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1,
    "line_words": 0, "upper": -1, "digits": 0, "distinct_words": 0, "stops": 0,
}

_SYMBOL, _UPPER, _DIGIT = np.zeros((3, 256), bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_DIGIT[48:58] = True


def _per_text(chunk: Words, marked: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    total = np.zeros(len(marked) + 1, np.int32)  # an Arrow string has less than 2 GB
    np.cumsum(marked, out=total[1:])
    return total[chunk.text_at[1:]] - total[chunk.text_at[:-1]]


def _repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text has it more than once, and whether it has it earlier."""
    joined = mix(keys ^ mix(text.astype(np.uint64), 7))
    order = np.argsort(joined, kind="stable")
    same = joined[order[1:]] == joined[order[:-1]]
    again, any_more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    any_more[order[1:]] = same
    any_more[order[:-1]] |= same
    return any_more, again


def _line_counts(chunk: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those equal to an earlier one, of each text."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.unique(np.concatenate((chunk.text_at[:-1], breaks + 1)))
    starts = starts[starts < len(chunk.data)]
    ends = np.minimum(np.append(starts[1:], len(chunk.data)), np.append(breaks, len(chunk.data))[np.searchsorted(breaks, starts)])
    filled = np.searchsorted(chunk.start, ends) > np.searchsorted(chunk.start, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(chunk.text_at, starts, "right") - 1
    _, again = _repeats(chunk.span_hashes(starts, ends, lower=False), text)
    return np.bincount(text, minlength=chunk.n_texts), np.bincount(text, again, chunk.n_texts).astype(np.int64)


def text_counts(chunk: Words) -> np.ndarray:
    """The COUNTS of every text of a chunk, one row each."""
    n_words = np.diff(chunk.word_at)
    words = chunk.span_hashes(chunk.start, chunk.end, lower=False)
    owner = np.repeat(np.arange(chunk.n_texts), n_words)
    runs, at = windows(words, chunk.word_at, 3)
    sizes = np.diff(at) * (n_words >= 3)
    whole = np.repeat(n_words >= 3, np.diff(at))
    more, _ = _repeats(runs[whole], np.repeat(np.arange(chunk.n_texts), sizes))
    first = (np.arange(at[-1]) + np.repeat(chunk.word_at[:-1] - at[:-1], np.diff(at)))[whole][more]
    covered = np.zeros(len(words) + 3, bool)
    for k in range(3):
        covered[first + k] = True
    _, seen = _repeats(words, owner)
    size = chunk.end - chunk.start
    in_word = np.zeros(len(chunk.data) + 1, np.int8)
    in_word[chunk.start] += 1
    np.subtract.at(in_word, chunk.end, 1)
    letters = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((chunk.data & 0xC0) != 0x80)
    n_lines, n_dup = _line_counts(chunk)
    by_word = lambda marked: np.bincount(owner, marked, chunk.n_texts).astype(np.int64)
    columns = [
        n_words, _per_text(chunk, letters), _per_text(chunk, _SYMBOL[chunk.data]), n_dup, by_word(covered[: len(words)]), n_lines,
        _per_text(chunk, _UPPER[chunk.data]), _per_text(chunk, _DIGIT[chunk.data]), by_word(~seen), by_word(size <= 3),
    ]
    return np.stack(columns, 1).astype(np.int64)


def _features(counts: np.ndarray) -> np.ndarray:
    n, chars, symbols, dup, repeat, lines, upper, digits, distinct, stops = np.maximum(counts.T, 0).astype(float)
    words, size = np.maximum(n, 1), np.maximum(chars, 1)
    return np.stack(
        [np.log1p(n), chars / words, symbols / size, dup / np.maximum(lines, 1), repeat / words, n / np.maximum(lines, 1), upper / size, digits / size, distinct / words, stops / words], 1
    )


def _counted(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(text_counts(chunk) for chunk in split_words(column))])


def learn_quality(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> FlatTrees:
    """Fit trees on about ``most_rows`` rows of ``documents`` that have a non-null ``quality`` in ``labels``.

    Only the texts of these rows are counted, and only their statistics reach the driver. They are picked by a hash of doc_id.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, most_rows / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], *map(pa.array, _counted(batch["text"]).T)], ["doc_id", "quality", *COUNTS])

    schema = StructType([StructField("doc_id", LongType()), sample.schema["quality"], *(StructField(c, LongType()) for c in COUNTS)])
    # The sample holds about most_rows small rows, however many labels there are.
    sample = F.broadcast(sample.withColumn("doc_id", F.col("doc_id").cast("long")))
    sampled = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sample, "doc_id")
    rows = sampled.mapInArrow(count, schema).orderBy("doc_id", *COUNTS).toPandas()
    return fit_trees(_features(rows[COUNTS].to_numpy(np.int64)), rows["quality"].to_numpy(float), list(FEATURES.values()))


def judge_quality(documents: DataFrame, model: FlatTrees) -> DataFrame:
    """Add the COUNTS of each whole ``text``, ``base_failed``, ``score`` and ``kept`` to ``documents``.

    A text fails the base rules with fewer than FEWEST_WORDS words, or if more than MOST_REPEATED_PERCENT of its words
    lie in three-word runs that it has twice. Other texts are kept if the trees give them a chance of one half
    or more. Null texts have no words. Columns of ``documents`` with these names are replaced.
    """
    added = [*(StructField(c, LongType()) for c in COUNTS), StructField("base_failed", BooleanType()), StructField("score", DoubleType()), StructField("kept", BooleanType())]
    documents = documents.drop(*(f.name for f in added))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counted(batch["text"])
            failed = (counts[:, 0] < FEWEST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
            score = model.predict(_features(counts))
            columns = [*batch.columns, *map(pa.array, (*counts.T, failed, score, ~failed & (score >= 0.5)))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *(f.name for f in added)])

    return documents.mapInArrow(judge, StructType([*documents.schema, *added]))

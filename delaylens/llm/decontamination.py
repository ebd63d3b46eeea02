"""Find passages of benchmark items in documents, also where a few words were changed.

Items and texts are compared as sequences of words, where A-Z count as a-z. Two sequences match if one
turns into the other by a few insertions, deletions and replacements of words. Comparing every window of a text with
every item that way is out of reach, so candidates come from the CGK embedding (Chakraborty, Goldenberg and Koucky,
2016): a random walk along the sequence copies the word it stands on and, by a coin that depends on the step and the word,
stays or moves on. Two walks with the same coins fall back into step after an edit, so a small edit distance becomes a small
Hamming distance. Sampled steps of a walk serve as a hash key, and repeated walks reach the wanted recall. Every
candidate is then checked by its exact edit distance.

Walks start only where they can lead to a match: a window within the allowed distance of an item must keep most of its
pairs of neighbouring words, and counting the pairs known from any item costs one look-up for each word. This rule loses
no match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.words import Words, mix, split_words

WALKS = 32
SAMPLED_STEPS = 3
EDIT_SHARE = 0.15
# Items with fewer words are found word for word only.
SHORTEST_ITEM = 8
# Still shorter ones stand in many clean texts by chance. Scripts without spaces are measured in characters.
FEWEST_WORDS = 3
FEWEST_LETTERS = 10
# Items are looked up in blocks of this many, each with a pass over the documents, so an index stays below 100 MB.
ITEMS_AT_ONCE = 50_000
_PAIR_BITS = 22


def allowed_edits(n_words: int) -> int:
    """Word edits up to which a window still counts as a copy of an item: 15 in 100 words, rounded down."""
    return int(n_words * EDIT_SHARE)


def edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edit distance of the word hashes ``a`` to each beginning of ``b``, from the empty one to all of it."""
    steps = np.arange(len(b) + 1)
    row = steps
    for i, word in enumerate(a, 1):
        best = np.concatenate(([i], np.minimum(row[1:] + 1, row[:-1] + (b != word))))
        row = np.minimum.accumulate(best - steps) + steps  # insertions run along the row
    return row


def walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """Hash keys of the CGK walk number ``walk`` over the windows from ``starts`` to ``ends``.

    A key joins a few steps, sampled from the first ``steps``; a walk that has left its window reads zeros.
    """
    sampled = set(np.random.default_rng((walk, steps)).choice(steps, SAMPLED_STEPS, replace=False).tolist())
    at, key = starts.copy(), np.zeros(len(starts), np.uint64)
    for step in range(max(sampled) + 1):
        here = np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        if step in sampled:
            key = mix(key + here)
        at += ((here >> np.uint64((7 * walk + 11 * step) % 64)) & np.uint64(1)).astype(np.int64)
    return key


class ItemIndex:
    """Benchmark items, ready to be looked up. It is sent to every task.

    Items are grouped by length, from one power of two to the next, and the walks of a group take as many steps as its
    shortest item could have words.
    """

    def __init__(self, ids: list[int], words: list[np.ndarray]) -> None:
        self.ids, self.words = ids, words
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        groups: dict[int, list[int]] = {}
        for k, item in enumerate(words):
            self.pairs[_pair_places(item)] = True
            groups.setdefault(1 << (len(item).bit_length() - 1), []).append(k)
        self.groups = []
        for steps, items in sorted(groups.items()):
            lengths = np.array([len(words[k]) for k in items])
            ends = np.cumsum(lengths)
            joined, walks = np.concatenate([words[k] for k in items]), []
            for walk in range(WALKS):
                keys = walk_keys(joined, ends - lengths, ends, steps, walk)
                order = np.argsort(keys)
                walks.append((keys[order], np.array(items)[order]))
            self.groups.append((steps, np.unique(lengths).tolist(), walks))

    def _starts(self, chunk: Words, total: np.ndarray, lengths: list[int]) -> np.ndarray:
        """First words of all windows that keep enough known pairs for an item of one of ``lengths``."""
        found = np.zeros(len(total), bool)
        for length in lengths:
            least = length - 1 - 3 * allowed_edits(length)
            found[: -length + 1] |= total[length - 1 :] - total[: -length + 1] >= least
            found[-length + 1 :] |= total[-1] - total[-length + 1 :] >= least
        return np.flatnonzero(found[:-1])

    def matches(self, chunk: Words) -> dict[int, list[tuple[int, int, int, int]]]:
        """For each text of the chunk that holds items, ``(item, first word, words, edits)`` of their best windows."""
        hashes = chunk.hashes()
        total = np.concatenate(([0], np.cumsum(self.pairs[_pair_places(hashes)]), [0])).astype(np.int32)
        total[-1] = total[-2]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for steps, lengths, walks in self.groups:
            starts = self._starts(chunk, np.pad(total, (0, max(0, lengths[-1] - len(total))), "edge"), lengths)
            starts = starts[starts < len(hashes)]
            if not len(starts):
                continue
            text = np.searchsorted(chunk.word_at, starts, "right") - 1
            ends = chunk.word_at[text + 1]
            tried: set[tuple[int, int]] = set()
            for walk, (keys, items) in enumerate(walks):
                wanted = walk_keys(hashes, starts, ends, steps, walk)
                low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
                hits = np.flatnonzero(high > low)
                # Windows that begin like the item come first: an exact copy ends the search for its item.
                first_words = np.array([self.words[items[k]][0] for k in low[hits]], np.uint64)
                for hit in hits[np.argsort(hashes[starts[hits]] != first_words, kind="stable")].tolist():
                    start, row = int(starts[hit]), int(text[hit])
                    for item in items[low[hit] : high[hit]].tolist():
                        if (item, start) in tried or best.get((row, item), (1,))[0] == 0:
                            continue
                        tried.add((item, start))
                        distance, n = self._nearest(item, hashes[start : ends[hit]])
                        if distance <= allowed_edits(len(self.words[item])):
                            found = (distance, start - int(chunk.word_at[row]), n)
                            best[row, item] = min(found, best.get((row, item), found))
        out: dict[int, list[tuple[int, int, int, int]]] = {}
        for (row, item), (distance, first, n) in sorted(best.items()):
            out.setdefault(row, []).append((item, first, n, distance))
        return out

    def _nearest(self, item: int, words: np.ndarray) -> tuple[int, int]:
        """The least edit distance of an item to the first n of ``words``, and that n."""
        length, edits = len(self.words[item]), allowed_edits(len(self.words[item]))
        row = edit_distances(self.words[item], words[: length + edits])
        n = int(np.argmin(row))
        return int(row[n]), n


def _pair_places(words: np.ndarray) -> np.ndarray:
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    return (pairs >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def _plain(text: bytes) -> str:
    """A text with one space between words and A-Z as a-z."""
    return b" ".join(text.lower().split()).decode()


class ShortItems:
    """Finds items of a few words, word for word, all of them in one pass over a text."""

    def __init__(self, items: dict[str, list[int]]) -> None:
        self.items, self.finder = items, None

    @staticmethod
    def fits(text: str) -> bool:
        """Whether an item is long enough to be searched for."""
        return text.count(" ") + 1 >= FEWEST_WORDS or sum(not c.isascii() for c in text) >= FEWEST_LETTERS

    def __getstate__(self) -> dict:
        return {"items": self.items, "finder": None}

    def matches(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """``(item, first word, words, edits)`` of the first copy of each item, by its number in the index."""
        if self.finder is None:
            import ahocorasick  # only benchmarks with short items need it

            self.finder = ahocorasick.Automaton()
            for item, numbers in self.items.items():
                self.finder.add_word(item, (item, numbers))
            self.finder.make_automaton()
        text, found = _plain(text), {}
        for last, (item, numbers) in self.finder.iter(text):
            first = last - len(item) + 1
            # Words written in ASCII letters don't match parts of words.
            inside = (item[0].isascii() and text[first - 1 : first].strip()) or (item[-1].isascii() and text[last + 1 : last + 2].strip())
            if not inside:
                place = text.count(" ", 0, first), item.count(" ") + 1
                found |= {number: (number, *place, 0) for number in numbers if number not in found}
        return list(found.values())


def _item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items of ``benchmark`` (``item_id``, ``text``) as indexes of bounded size."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow().combine_chunks()
        ids, words, short, short_ids = [], [], {}, []
        for chunk in split_words(part["text"].combine_chunks()) if part.num_rows else ():
            hashes = chunk.hashes()
            for k in range(chunk.n_texts):
                item = hashes[chunk.word_at[k] : chunk.word_at[k + 1]]
                if len(item) >= SHORTEST_ITEM:
                    ids.append(part["item_id"][chunk.first_row + k].as_py())
                    words.append(item)
                elif ShortItems.fits(text := _plain(part["text"][chunk.first_row + k].as_py().encode())):
                    short.setdefault(text, []).append(len(short_ids))
                    short_ids.append(part["item_id"][chunk.first_row + k].as_py())
        # Short items are numbered after the others.
        index = ItemIndex(ids, words)
        index.short = ShortItems({text: [len(ids) + k for k in numbers] for text, numbers in short.items()})
        index.ids = [*ids, *short_ids]
        yield index


def _matches_in(column: pa.Array, index: ItemIndex) -> Iterator[tuple[int, list[tuple[int, int, int, int]]]]:
    """Row and matches of every text that holds an item."""
    for chunk in split_words(column):
        found = index.matches(chunk)
        for k in range(chunk.n_texts) if index.short.items else ():
            if copies := index.short.matches(chunk.data[chunk.text_at[k] : chunk.text_at[k + 1]].tobytes()):
                found[k] = [*found.get(k, []), *copies]
        for text, items in found.items():
            yield chunk.first_row + text, items


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every item of ``benchmark`` (``item_id``, ``text``) found in ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of the best window (words counted from 0) and
    its ``edits``. Items with fewer than SHORTEST_ITEM words are found word for word only, and those with fewer than
    FEWEST_WORDS only if they have FEWEST_LETTERS characters outside ASCII, as in scripts without spaces. Null and empty texts
    match nothing.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = documents.sparkSession.createDataFrame([], schema)
    for index in _item_blocks(benchmark):

        def search(batches: Iterable[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"]
                hits = [
                    (ids[row].as_py(), index.ids[item], first, n, edits)
                    for row, items in _matches_in(batch["text"], index)
                    for item, first, n, edits in items
                ]
                columns = zip(*hits, strict=True) if hits else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "first_word", "n_words", "edits"]
                )

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``text`` holds no item of ``benchmark``, with all their columns."""
    for index in _item_blocks(benchmark):

        def clean(batches: Iterable[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _ in _matches_in(batch["text"], index)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents

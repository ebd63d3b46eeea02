"""Leave out lines that many documents share, but for one document that keeps them.

Every line is hashed and the hashes are sorted over the whole cluster: dealt to tasks by ranges of hash, document and
line number, and sorted in each task. A task then reads the lines of one hash after the other, last document first, so
the first one that it meets is the one to keep. Since the ranges also cut by document, a line that stands in every
document is spread over many tasks; what such a line means is settled once the tasks at its ends are known.

No text is shuffled for that. The result is a small compressed bitmap for each document, by which the texts are cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from delaylens.llm.storage import saved, without

_NO_ID = -(1 << 63)
_PLACES = "doc long, text_key long, line int"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """A 128-bit hash of a line without outer white space, A-Z as a-z; null if under ``shortest`` code points are left."""
    line = line.strip().lower()
    if len(line) < shortest or (not line.isascii() and len(line.decode()) < shortest):
        return None
    return blake2b(line, digest_size=16).digest()


def _document(documents: DataFrame) -> tuple[Column, Column]:
    """Document number and text hash of a row; together they name the rows that are cut alike."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), F.xxhash64("text")


def _lines(shortest: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, places = [], [], []
            for row, text in enumerate(batch["text"].cast(pa.large_binary())):
                for place, line in enumerate(text.as_py().split(b"\n")):
                    if key := line_key(line, shortest):
                        keys.append(key)
                        rows.append(row)
                        places.append(place)
            rows = pa.array(rows, pa.int64())
            columns = [pa.array(keys, pa.binary()), batch["doc"].take(rows), batch["text_key"].take(rows), pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc", "text_key", "line"])

    return run


def _surplus(at_least: int):
    """Reads sorted lines, last document first, and returns those to drop.

    The first and the last key of a batch may go on in other batches and tasks. Their lines are returned with the key,
    for a later decision; all others come without.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.frombuffer(b"".join(batch["key"].to_pylist()), np.uint64).reshape(-1, 2)
            doc = batch["doc"].to_numpy()
            new_key = np.concatenate(([True], (key[1:] != key[:-1]).any(1)))
            new_doc = new_key | np.concatenate(([True], doc[1:] != doc[:-1]))
            of_key, starts = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
            documents = np.add.reduceat(new_doc.astype(int), starts)
            is_open = (of_key == 0) | (of_key == len(starts) - 1)
            drop = (documents[of_key] >= at_least) & (doc != doc[starts][of_key])
            later, now = batch.filter(pa.array(is_open)), batch.filter(pa.array(drop & ~is_open))
            yield later
            yield pa.RecordBatch.from_arrays([pa.nulls(now.num_rows, pa.binary()), *now.columns[1:]], now.schema.names)

    return run


def _bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for lines in batch["lines"]:
            dropped = lines.values.to_numpy()
            bits = np.ones((dropped.max() // 8 + 1) * 8, bool)
            bits[dropped] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc"], batch["text_key"], pa.array(keep, pa.binary())], ["doc", "text_key", "keep"])


def repeated_line_bitmaps(documents: DataFrame, shortest: int = 20, at_least: int = 3) -> DataFrame:
    """Which lines to keep of every document that loses any: ``doc``, ``text_key`` and ``keep``.

    ``keep`` is a zlib-compressed bitmap, first line first; lines after its end stay. See ``without_repeated_lines`` for
    the rule.
    """
    doc, text_key = _document(documents)
    texts = documents.where("text is not null").select("text", doc.alias("doc"), text_key.alias("text_key"))
    lines = saved(texts.mapInArrow(_lines(shortest), f"key binary, {_PLACES}"), "repeated_lines")
    order = ["key", F.desc("doc"), "text_key", "line"]
    found = saved(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_surplus(at_least), f"key binary, {_PLACES}"),
        "repeated_lines",
    )
    is_open = found.where("key is not null")
    documents_of = is_open.select("key", "doc").distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
    common = saved(documents_of.where(F.col("n") >= at_least), "repeated_lines")
    late = is_open.join(common, "key").where("doc != keeper")
    dropped = found.where("key is null").unionByName(late.select(found.columns)).groupBy("doc", "text_key")
    return dropped.agg(F.collect_set("line").alias("lines")).mapInArrow(_bitmaps, "doc long, text_key long, keep binary")


def _cut(text: str, keep: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for old, bitmap in zip(batch[text].cast(pa.large_binary()), batch[keep], strict=True):
                old = old.as_py()
                lines = left = (old or b"").split(b"\n")
                if bitmap.is_valid:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
                    left = [line for k, line in enumerate(lines) if k >= len(bits) or bits[k]]
                    old = b"\n".join(left)
                texts.append(old)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
            columns = {name: batch[name] for name in batch.schema.names if name != keep}
            columns[text] = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(batch[text].type)
            columns |= {"n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def without_repeated_lines(documents: DataFrame, shortest: int = 20, at_least: int = 3) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with shortened texts, and with ``n_lines`` (before) and ``n_dropped``.

    Texts are cut at ``\\n``. Lines are equal if they are so without white space at both ends, A-Z as a-z. A line of
    ``shortest`` code points or more that stands in ``at_least`` documents or more is dropped everywhere but in the
    document with the largest ``doc_id``, where it stays as often as it is there. Null texts stay null; they and empty
    texts count as one empty line. Rows with the same doc_id count as one document, and so do all rows without one,
    which comes last. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    rest = documents.drop("n_lines", "n_dropped")
    doc, text_key, keep = (without(rest, name) for name in ("doc", "text_key", "keep"))
    bitmaps = repeated_line_bitmaps(documents, shortest, at_least).toDF(doc, text_key, keep)
    number, text_hash = _document(rest)
    marked = rest.withColumns({doc: number, text_key: text_hash}).join(bitmaps, [doc, text_key], "left").select(*rest.columns, keep)
    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return marked.mapInArrow(_cut(next(c for c in rest.columns if c.lower() == "text"), keep), StructType([*rest.schema.fields, *counts]))

"""WARC archives in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames of about a megabyte, each holding whole WARC records, and ends with the
seek table of the Zstandard seekable format. Any tool that reads Zstandard can unpack it. The index names for every
record its bundle, its frame and its place within the unpacked frame, so that one record costs one frame to read.

A task that is run again writes a new file. The index, written by Spark, names only the files of tasks that ended well.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.storage import saved
from delaylens.session import run_dir

FRAME_BYTES = 1 << 20
SMALLEST_SHARED = 1000

_SKIPPABLE, _SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, place long, size long"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, payload_bytes: int, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit that names the record that has it."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": payload_bytes,
        "Content-Type": "application/http;msgtype=response",
    }
    block = b""
    if refers_to is None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: memoryview, place: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record that starts at ``place``."""
    raw = data.obj
    end = raw.index(b"\r\n\r\n", place)
    lines = raw[place:end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
    block = end + 4
    after = block + int(fields["Content-Length"])
    return fields, bytes(data[block:after]), after + 4


class BundleWriter:
    """Writes records to frames of a bundle and says where each of them lies."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.buffer, self.frames = stream, bytearray(), []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its place there."""
        if self.buffer and len(self.buffer) + len(record) > FRAME_BYTES:
            self._end_frame()
        self.buffer += record
        return len(self.frames), len(self.buffer) - len(record)

    def _end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.buffer))
        self.stream.write(packed)
        self.frames.append((len(packed), len(self.buffer)))
        self.buffer.clear()

    def close(self) -> None:
        if self.buffer:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEK_TABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


def read_frame(file: pa.NativeFile, frame: int) -> bytes:
    """Unpack one frame of a bundle, found by the seek table at its end."""
    size = file.size()
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEK_TABLE:
        raise ValueError("not a seekable Zstandard bundle")
    file.seek(size - 9 - 8 * frames)
    table = [struct.unpack("<II", file.read(8)) for _ in range(frames)]
    file.seek(sum(packed for packed, _ in table[:frame]))
    return zstandard.ZstdDecompressor().decompress(file.read(table[frame][0]), max_output_size=table[frame][1])


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) to bundles in ``folder``; returns their INDEX.

    Of equal payloads of SMALLEST_SHARED bytes or more, the one with the largest page_id is stored, and the others revisit it.
    If that id is repeated, the first url counts, and of equal rows one does.
    A null ``html`` is an empty payload. ``folder`` is a URI that pyarrow can write to and every executor can reach.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    # Only payloads that occur twice are listed, so nearly all pages find no partner.
    shared = (
        rows.where(F.col("payload_bytes") >= SMALLEST_SHARED)
        .groupBy("digest", "page_id")
        .agg(F.count("*").alias("n"))
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.max_by("n", "page_id").alias("same_id"), F.sum("n").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    shared = saved(shared, "web_archive")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", refers_to)
    if not shared.where("same_id > 1").isEmpty():
        # Ids should be unique, so few rows if any have to be put in order.
        tied = (F.col("same_id") > 1) & (F.col("page_id") == F.col("stored"))
        turn = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
        later = rows.where(tied).withColumn("refers_to", F.when(turn > 1, F.col("stored")))
        rows = rows.where(~F.coalesce(tied, F.lit(False))).unionByName(later)
    rows = rows.drop("stored", "same_id")
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, writer = f"{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if writer is None:
                    store.create_dir(path, recursive=True)
                    writer = BundleWriter(store.open_output_stream(f"{path}/{name}", compression=None))
                record = warc_record(row["page_id"], row["url"], row["payload"] or b"", row["digest"], row["payload_bytes"], row["refers_to"], date)
                places.append((row["page_id"], name, *writer.add(record), len(record)))
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            columns = list(zip(*places, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["page_id", "bundle", "frame", "place", "size"])
        if writer:
            writer.close()

    return saved(rows.mapInArrow(write, INDEX), "web_archive")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names back from the bundles in ``folder``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload``, null for
    revisits. A stored payload that doesn't have the digest of its record is an error.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
        for batch in batches:
            for frame in batch.to_pylist():
                with store.open_input_file(f"{path}/{frame['bundle']}") as file:
                    data = memoryview(read_frame(file, frame["frame"]))
                out = []
                for place in frame["places"]:
                    fields, block, _ = parse_record(data, place)
                    digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
                    if fields["WARC-Type"] == "response":
                        payload = block[block.index(b"\r\n\r\n") + 4 :]
                        if hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {frame['bundle']}")
                    size = int(fields["Payload-Length"]) if payload is None else len(payload)
                    out.append((number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To")), payload))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    frames = index.groupBy("bundle", "frame").agg(F.collect_list("place").alias("places"))  # a frame has a megabyte of records
    return frames.mapInArrow(read, schema)


def as_arrow_uri(uri: str) -> str:
    """The name that pyarrow has for a folder of Hadoop's file systems; ``wasb`` and ``wasbs`` have none."""
    for scheme, other in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "file:///dbfs/")):
        if uri.startswith(scheme):
            return other + uri.removeprefix(scheme).lstrip("/")
    return "file:///" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else uri


def archive_folder(pages: DataFrame) -> str:
    """A new folder for bundles under ``spark.checkpoint.dir``, as a full URI."""
    spark = pages.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_dir(spark, "warc"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return as_arrow_uri(files.makeQualified(path).toUri().toString())

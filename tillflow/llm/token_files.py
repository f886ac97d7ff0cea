"""Token ids of documents in compressed files that give out single documents.

A file is a series of independent zstandard frames, one per document, each the
document's ids as little-endian unsigned 32-bit integers. Two skippable frames
end it: the documents' keys as an Arrow stream, and the seek table of the
public zstandard seekable format, with the sizes and a checksum of every frame.
Any zstandard tool can unpack a whole file; ``list_documents`` reads only its end,
and ``read_documents`` only the frames asked for.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.packing import Encoder
from tillflow.session import materialize

# Compressed bytes of one file, and of one read.
FILE_BYTES = 64 << 20
READ_BYTES = 8 << 20
# Numbers of the public formats: a skippable frame, the seek table's end, its checksum flag.
SKIPPABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("size", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
FOOTER = "<IBI"
FOOTER_SIZE = struct.calcsize(FOOTER)


class DamagedFile(Exception):
    """A token file whose seek table or frames do not match their checksums."""


def checksum(data: bytes) -> int:
    """Low half of the data's XXH64, as seek tables hold it."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a local path or a URI such as s3:// or hdfs://."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def skippable(content: bytes) -> bytes:
    return struct.pack("<II", SKIPPABLE, len(content)) + content


def file_end(entries: list[tuple[int, int, int]], keys: pa.Array) -> bytes:
    """Key frame and seek table that close a file."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([keys], names=["key"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    named = skippable(sink.getvalue().to_pybytes())
    table = np.array([*entries, (len(named), 0, checksum(b""))], ENTRY)
    return named + skippable(table.tobytes() + struct.pack(FOOTER, len(table), HAS_CHECKSUMS, SEEKABLE))


def read_end(file: pa.NativeFile) -> tuple[np.ndarray, list]:
    """Seek table entries of the documents in a file, and their keys."""
    size = file.size()
    count, flags, magic = struct.unpack(FOOTER, file.read_at(FOOTER_SIZE, size - FOOTER_SIZE))
    if magic != SEEKABLE or not flags & HAS_CHECKSUMS:
        raise DamagedFile("no seek table with checksums at the end of the file")
    length = count * ENTRY.itemsize
    at = size - FOOTER_SIZE - length
    table = np.frombuffer(file.read_at(length, at), ENTRY)
    named = int(table["size"][-1])
    content = file.read_at(named - 8, at - 8 - named + 8)
    keys = pa.ipc.open_stream(content).read_all()["key"].to_pylist()
    if len(keys) != count - 1:
        raise DamagedFile("the seek table does not match the list of documents")
    return table[:-1], keys


def encode(docs: DataFrame, key: str, text: str, definition: str, end_id: int) -> DataFrame:
    """Each document's ids as one compressed frame: ``key, unpacked, checksum, frame``."""

    @F.pandas_udf("struct<unpacked:bigint,checksum:bigint,frame:binary>")
    def frames(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, packer = Encoder(definition), zstandard.ZstdCompressor()
        for texts in batches:
            raw = [np.array([*encoder.ids(t), end_id], "<u4").tobytes() for t in texts]
            yield pd.DataFrame(
                {
                    "unpacked": [len(r) for r in raw],
                    "checksum": [checksum(r) for r in raw],
                    "frame": [packer.compress(r) for r in raw],
                }
            )

    return docs.select(F.col(key).alias("key"), frames(F.col(text)).alias("f")).select("key", "f.*")


def write_documents(
    docs: DataFrame, key: str, text: str, definition: str, end_id: int, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write the ids of all documents to files in ``folder``, in ascending key order.

    Each document is the ids of its whole text under the tokenizer ``definition``,
    then ``end_id``; a null text is empty. Rows without key come first, rows that
    repeat a key are written once each. Returns ``part, file, documents, ids``, one
    row per file that counts: a task that runs twice writes two files and only one
    is listed. ``folder`` is a place that all executors share.
    """
    frames = materialize(encode(docs, key, text, definition, end_id), "frames")
    frames = frames.withColumn("_row", F.monotonically_increasing_id())
    total = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    order = ["key", "checksum", "_row"]
    ranged = frames.repartitionByRange(-(-total // file_bytes) or 1, *order).sortWithinPartitions(*order)
    key_type = pa.schema(docs.select(key).limit(0).toArrow().schema).field(0).type

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, entries, keys = TaskContext.get().partitionId(), None, [], []
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if out is None and len(batch):
                system, inner = locate(path)
                system.create_dir(inner.rsplit("/", 1)[0])
                out = system.open_output_stream(inner, compression=None)
            for frame in batch["frame"]:
                out.write(frame.as_buffer())
            sizes = (len(f.as_buffer()) for f in batch["frame"])
            entries += zip(sizes, batch["unpacked"].to_pylist(), batch["checksum"].to_pylist())
            keys += batch["key"].to_pylist()
        if out is not None:
            out.write(file_end(entries, pa.array(keys, key_type)))
            out.close()
            ids = sum(unpacked for _, unpacked, _ in entries) // 4
            row = {"part": part, "file": path, "documents": len(keys), "ids": ids}
            yield pa.RecordBatch.from_pylist([row])

    return materialize(ranged.mapInArrow(write, "part long, file string, documents long, ids long"), "token_files")


def list_documents(files: DataFrame, key_type: str) -> DataFrame:
    """Where each document lies, from the ends of the files alone.

    Returns ``key, start, n_ids, file, at, size, unpacked, checksum``; ``start`` counts
    the ids of all documents before it, in all files. ``files`` has one row per file.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    placed = placed.repartition(max(1, files.count()), "part")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            system, inner = locate(row.file)
            with system.open_input_file(inner) as file:
                table, keys = read_end(file)
            sizes, unpacked = table["size"].astype("int64"), table["unpacked"].astype("int64")
            yield pd.DataFrame(
                {
                    "key": pd.Series(keys, dtype=object),
                    "start": row.first + (np.cumsum(unpacked) - unpacked) // 4,
                    "n_ids": unpacked // 4,
                    "file": row.file,
                    "at": np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "unpacked": unpacked,
                    "checksum": table["checksum"].astype("int64"),
                }
            )

    columns = "start long, n_ids long, file string, at long, size long, unpacked long, checksum long"
    return placed.mapInPandas(listed, f"key {key_type}, {columns}")


def spans(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows whose frames lie side by side in one file, up to READ_BYTES unpacked."""
    apart = (rows.file != rows.file.shift()) | (rows["at"] != (rows["at"] + rows["size"]).shift())
    for _, run in rows.groupby(apart.cumsum(), sort=False):
        for _, span in run.groupby(run.unpacked.cumsum() // READ_BYTES, sort=False):
            yield span


def read_documents(listed: DataFrame) -> DataFrame:
    """The ids of listed documents: ``key, start, ids``, ids as little-endian 32-bit integers.

    ``listed`` is any choice of rows of ``list_documents``. Only their frames are read
    and unpacked. Raises DamagedFile where a frame does not match its checksum.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for rows in batches:
            for span in spans(rows):
                system, inner = locate(span.file.iloc[0])
                first = int(span["at"].iloc[0])
                with system.open_input_file(inner) as file:
                    data = memoryview(file.read_at(int(span["size"].sum()), first))
                ids = []
                for at, size, check in zip(span["at"] - first, span["size"], span.checksum):
                    ids.append(unpacker.decompress(data[at : at + size]))
                    if checksum(ids[-1]) != check:
                        raise DamagedFile(f"{span.file.iloc[0]}: wrong checksum at byte {first + at}")
                yield pd.DataFrame({"key": span.key, "start": span.start, "ids": ids})

    return listed.mapInPandas(read, f"key {listed.schema['key'].dataType.simpleString()}, start long, ids binary")

"""Token ids in files of independently compressed documents.

A file is a series of zstandard frames, one for each document's ids (little-endian unsigned
32-bit integers), then a frame with the documents' ids as JSON, then a seek
table in the zstandard seekable format: a skippable frame with every frame's
compressed size, plain size and checksum.  Any zstandard tool can unpack the
file, and a reader that wants a few documents decompresses only theirs.

Spark's own writer puts the files in place, so they can go to any storage that
Spark writes to, and a task that is run again leaves no partial file.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.tokens import encode_rows

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
#: Number of frames, descriptor, magic number.
FOOTER_BYTES = 9


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class Archive:
    """Builds one file in memory."""

    def __init__(self, level: int = 3):
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[bytes] = []
        self.entries: list[tuple[int, int, int]] = []
        self.docs: list = []
        self.size = 0

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.frames.append(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))
        self.size += len(packed)

    def add(self, doc, ids: np.ndarray) -> None:
        self._frame(ids.astype("<u4").tobytes())
        self.docs.append(doc)

    def finish(self) -> bytes:
        self._frame(json.dumps(self.docs).encode())
        table = np.array(self.entries, ENTRY).tobytes()
        number = lambda n: n.to_bytes(4, "little")
        head = number(SKIPPABLE_MAGIC) + number(len(table) + FOOTER_BYTES)
        foot = number(len(self.entries)) + bytes([HAS_CHECKSUMS]) + number(SEEKABLE_MAGIC)
        return b"".join([*self.frames, head, table, foot])


def read_archive(data: bytes, wanted: Collection | None = None) -> Iterator[tuple[object, int, bytes]]:
    """(document id, ids before it in the file, its ids as bytes) for all or the ``wanted`` documents."""
    if len(data) < FOOTER_BYTES or int.from_bytes(data[-4:], "little") != SEEKABLE_MAGIC:
        raise ValueError("not a token file: the seek table is missing")
    frames = int.from_bytes(data[-FOOTER_BYTES:-5], "little")
    table = np.frombuffer(data, ENTRY, frames, len(data) - FOOTER_BYTES - frames * ENTRY.itemsize)
    ends = np.cumsum(table["packed"], dtype=np.int64)
    before = np.cumsum(table["plain"], dtype=np.int64) - table["plain"]
    unpack = zstandard.ZstdDecompressor().decompress

    def frame(k: int) -> bytes:
        plain = unpack(data[ends[k] - table["packed"][k]:ends[k]])
        if _checksum(plain) != table["checksum"][k]:
            raise ValueError(f"frame {k} of a token file is damaged")
        return plain

    for k, doc in enumerate(json.loads(frame(frames - 1))):
        if wanted is None or doc in wanted:
            yield doc, int(before[k]) // 4, frame(k)


def write_token_files(
    df: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = 32_000_000,
) -> None:
    """Tokenize every whole text and write the ids to new files in ``path``, in ascending id order.

    ``end_id`` follows each text's ids; null counts as empty text.  Ids must be integers or
    strings; null ids come first, and repeated rows are written as often as they occur.  A file is
    closed once it has ``file_bytes``.  An empty table writes no file with documents.
    """
    source = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = Archive()

        def finished() -> pa.RecordBatch:
            return pa.record_batch([pa.array([archive.finish()], pa.large_binary())], names=["archive"])

        for batch in batches:
            for doc, ids in encode_rows(source.value, batch.column(0).to_pylist(), batch.column(1).to_pylist(), end_id):
                archive.add(doc, ids)
                if archive.size >= file_bytes:
                    yield finished()
                    archive = Archive()
        if archive.docs:
            yield finished()

    # The text writer puts each row in a file of its own and ends it with a separator.  That is the
    # magic number that must close the seek table, so the rows go without it.
    magic = SEEKABLE_MAGIC.to_bytes(4, "little")
    (
        df.select(id_col, text_col)
        .repartitionByRange(F.col(id_col).asc_nulls_first())
        .sortWithinPartitions(F.col(id_col).asc_nulls_first())
        .mapInArrow(build, "archive binary")
        .select(F.expr("substring(archive, 1, length(archive) - 4)").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", magic.decode("ISO-8859-1"))
        .text(path)
    )


def read_token_files(
    spark: SparkSession, path: str, id_type: str = "long", wanted: Collection | None = None
) -> DataFrame:
    """Read token files back: (file, id, file_start, ids), one row per document.

    ``file_start`` counts the ids before the document in its file.  With ``wanted`` ids, only those
    documents are decompressed.  A damaged frame fails the read.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.int64() if id_type == "long" else pa.string()
        names = ["file", "id", "file_start", "ids"]

        def rows(held: list[tuple]) -> pa.RecordBatch:
            file, doc, start, ids = zip(*held, strict=True)
            columns = [pa.array(file), pa.array(doc, kind), pa.array(start, pa.int64()), pa.array(ids, pa.binary())]
            return pa.record_batch(columns, names=names)

        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                if not content.as_py():
                    continue
                held, size = [], 0
                for found in read_archive(content.as_py(), wanted):
                    held.append((file.as_py(), *found))
                    size += len(found[-1])
                    if size > 8_000_000:
                        yield rows(held)
                        held, size = [], 0
                if held:
                    yield rows(held)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(unpack, f"file string, id {id_type}, file_start long, ids binary")

"""Token ids in length-delimited binary record files, with an index for shuffled reads.

A record file is a run of frames, each made of

* the payload's length, 8 bytes little-endian, and its masked CRC-32C, 4 bytes;
* the payload, and its masked CRC-32C, 4 bytes.

A payload is one byte for the width of an id (2 or 4, plus 128 if the
document has no id of its own), the document id in 8 bytes, and the token
ids, all little-endian. Files and the frames in them follow ascending
document id. The index is a Parquet table with the file, byte offset and size
of every frame, so that a reader can fetch documents in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlens.llm.checksums import crc32c, masked
from weatherlens.llm.tokens import text_encoder
from weatherlens.plans import scratch_path

# A file is closed once it holds this many bytes.
FILE_BYTES = 128 << 20
# Files are written and read in pieces of about this size.
BUFFER_BYTES = 4 << 20
END_ID = 2

INDEX_SCHEMA = "doc_id long, file string, record long, position long, size long, n_tokens long"
_HEAD = struct.Struct("<QI")
_PAYLOAD = struct.Struct("<Bq")
_NO_ID = 128


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or an absolute path."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def frame(payload: bytes) -> bytes:
    """One framed record."""
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(crc32c(length))) + payload + struct.pack("<I", masked(crc32c(payload)))


def read_frames(stream) -> Iterator[bytes]:
    """The payloads of an open record file; a wrong checksum or a cut frame raises ValueError."""
    while head := stream.read(_HEAD.size):
        if len(head) < _HEAD.size or _HEAD.unpack(head)[1] != masked(crc32c(head[:8])):
            raise ValueError("damaged record length")
        size = _HEAD.unpack(head)[0]
        body = stream.read(size + 4)
        if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked(crc32c(body[:size])):
            raise ValueError("damaged record")
        yield body[:size]


def pack_ids(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """A record's payload."""
    return _PAYLOAD.pack(width | (_NO_ID if doc_id is None else 0), doc_id or 0) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a payload."""
    kind, doc_id = _PAYLOAD.unpack_from(payload)
    return None if kind & _NO_ID else doc_id, np.frombuffer(payload, f"<u{kind & 127}", offset=_PAYLOAD.size).astype("<u4")


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, file_bytes: int = FILE_BYTES
) -> None:
    """Encode whole texts and write them as record files under `folder`/records with an index under `folder`/index.

    Every row becomes one record that ends with `end_id`; null and empty texts
    hold nothing else. Rows without an id come first and repeated ids stay
    side by side. A task writes each file under a temporary name and renames
    it when complete, and a repeated task writes the same bytes again, so
    lost executors leave no half files in the index.
    """
    target = f"{folder}/records"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, root = open_folder(target)
        store.create_dir(root, recursive=True)
        part, number, stream, rows = TaskContext.get().partitionId(), 0, None, []

        def close() -> pa.RecordBatch:
            stream.close()
            store.move(f"{root}/{unfinished}", f"{root}/{name}")
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "file", "record", "position", "size", "n_tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if stream is None:
                    name = f"part-{part:06d}-{number:04d}.records"
                    unfinished = f".{name}-{uuid.uuid4().hex}"
                    stream, rows, position = store.open_output_stream(f"{root}/{unfinished}", buffer_size=BUFFER_BYTES), [], 0
                ids = np.append(np.frombuffer(encoder.encode(text.as_py()), "<u4"), np.uint32(end_id))
                record = frame(pack_ids(doc_id, ids, width))
                stream.write(record)
                rows.append((doc_id, name, len(rows), position, len(record), len(ids)))
                position += len(record)
                if position >= file_bytes:
                    yield close()
                    stream, number = None, number + 1
        if stream is not None:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder: doc_id, start (tokens of all records before it), n_tokens and ids (binary, unsigned 32-bit).

    Each task streams whole files, checking every frame.
    """
    files = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    # One row per file, thousands of documents each, so one task can lay them end to end.
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    target = f"{folder}/records"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(target)
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", buffer_size=BUFFER_BYTES) as stream:
                    for payload in read_frames(stream):
                        doc_id, ids = unpack_ids(payload)
                        rows.append((doc_id, start, len(ids), ids.tobytes()))
                        start += len(ids)
                        held += ids.nbytes
                        if held >= BUFFER_BYTES:
                            yield _rows(rows)
                            rows, held = [], 0
                if rows:
                    yield _rows(rows)

    # A stated number of partitions: by the size of this list alone, Spark would read all files in one task.
    readers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    located = files.select("file", before.alias("start")).repartition(readers, "file")
    return located.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "start", "n_tokens", "ids"])


def read_documents(folder: str, index_rows: list[tuple[str, int, int]]) -> list[tuple[int | None, np.ndarray]]:
    """Fetch single records by (file, position, size), in any order."""
    store, root = open_folder(f"{folder}/records")
    found = []
    for name, position, size in index_rows:
        with store.open_input_file(f"{root}/{name}") as file:
            file.seek(position)
            found.append(unpack_ids(next(read_frames(pa.BufferReader(file.read(size))))))
    return found


def stored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's tokens as record files, read them back and give each one's place, length and checksum."""
    folder = scratch_path(spark, "token-records")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_records(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, path)
    return read_token_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

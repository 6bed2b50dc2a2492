"""Token ids in binary files whose documents can be read one at a time.

A file holds one independent zstandard frame per document, with the ids as little-endian unsigned 32-bit
integers. Then comes a skippable frame with the document ids (signed 64-bit; the smallest value stands for
null), and last the seek table of the zstandard seekable format: compressed size, plain size and checksum
of every frame. The checksum is the low half of XXH64 over the plain bytes. A reader fetches the tables from
the end of the file, then only the frames it wants; ordinary zstandard tools decompress the whole file.
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.arrays import blocks, utf8
from lakeworks.llm.tokens import encoder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
NO_ID = -(2**63)
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_LEVEL = 3

FILES_SCHEMA = "part int, path string, first_doc long, n_docs long, n_tokens long"


def _u32(*values: int) -> bytes:
    return np.array(values, "<u4").tobytes()


class TokenFileWriter:
    """Writes documents one after the other and the tables on ``close``."""

    def __init__(self, stream):
        self._stream, self._pack = stream, zstandard.ZstdCompressor(level=_LEVEL).compress
        self._ids: list[int] = []
        self._entries: list[tuple[int, int, int]] = []

    def write(self, doc_id: int | None, tokens: np.ndarray) -> None:
        plain = tokens.astype("<u4").tobytes()
        packed = self._pack(plain)
        self._stream.write(packed)
        self._ids.append(NO_ID if doc_id is None else doc_id)
        self._entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = np.array(self._ids, "<i8").tobytes()
        entries = [*self._entries, (8 + len(ids), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        table = np.array(entries, _ENTRY).tobytes()
        self._stream.write(_u32(SKIPPABLE, len(ids)) + ids)
        self._stream.write(_u32(SEEK_TABLE, len(table) + 9) + table)
        self._stream.write(_u32(len(entries)) + bytes([CHECKSUMS]) + _u32(SEEKABLE))


class TokenFileReader:
    """Random access to the documents of one file: ``doc_ids`` in file order, ``tokens(k)`` of the k-th."""

    def __init__(self, stream):
        self._stream, size = stream, stream.size()
        end = self._at(size - 9, 9)
        count, magic = int(np.frombuffer(end[:4], "<u4")[0]), int(np.frombuffer(end[5:], "<u4")[0])
        if magic != SEEKABLE or end[4] != CHECKSUMS:
            raise ValueError("not a token file: the seek table is missing")
        table = size - 9 - count * _ENTRY.itemsize
        self._entries = np.frombuffer(self._at(table, count * _ENTRY.itemsize), _ENTRY)[:-1]
        self._starts = np.cumsum(self._entries["packed"], dtype=np.int64) - self._entries["packed"]
        self.doc_ids = np.frombuffer(self._at(table - 8 - 8 * (count - 1), 8 * (count - 1)), "<i8")
        self._unpack = zstandard.ZstdDecompressor().decompress

    def _at(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def tokens(self, k: int) -> np.ndarray:
        entry = self._entries[k]
        plain = self._unpack(self._at(int(self._starts[k]), int(entry["packed"])), max_output_size=int(entry["plain"]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"damaged frame {k}")
        return np.frombuffer(plain, "<u4")


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_token: int, id_column: str = "doc_id", text_column: str = "text", order: Sequence[Column] | None = None
) -> DataFrame:
    """Encode all texts into files under ``folder``, in ascending id order or in the given one, and return the list of files.

    ``folder`` must be new and shared by all executors. Each task writes one file under a name of its own, and only
    the files of tasks that finished are listed in ``<folder>/files``, so a lost executor or a task that
    ran twice leaves at most an unlisted file. ``end_token`` closes each document. A null text is empty, null ids come
    first, and rows that repeat an id are all written. ``part`` numbers the files in that order.
    """
    spark = documents.sparkSession
    data = f"{folder}/tokens"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = blocks(batches, 1)
        head = next(parts, None)
        if head is None:
            return
        path = f"{data}/{uuid.uuid4().hex}.zst"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        n_docs = n_tokens = 0
        with store.open_output_stream(name, compression=None) as stream:
            writer = TokenFileWriter(stream)
            for block in itertools.chain([head], parts):
                tokens, offsets = encoder(tokenizer).encode(*utf8(block.column(1)))
                for k, doc_id in enumerate(block.column(0).to_pylist()):
                    writer.write(doc_id, np.append(tokens[offsets[k] : offsets[k + 1]], np.uint32(end_token)))
                n_docs, n_tokens = n_docs + block.num_rows, n_tokens + len(tokens) + block.num_rows
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path], "first_doc": head.column(0)[:1], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    key = F.col(f"`{id_column}`").cast("long")
    order = {f"order_{k}": column for k, column in enumerate([key] if order is None else order)}
    rows = documents.select(key.alias("id"), F.col(f"`{text_column}`").alias("text"), *[column.alias(name) for name, column in order.items()])
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("id", "text").mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files: id, tokens before it in all files, token count and CRC-32 of its ids."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as stream:
                    reader = TokenFileReader(stream)
                    found = [(len(t), zlib.crc32(t)) for t in map(reader.tokens, range(len(reader.doc_ids)))]
                sizes, sums = np.array(found, np.int64).reshape(-1, 2).T
                ids = pa.array(reader.doc_ids, mask=reader.doc_ids == NO_ID)
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": sums})

    spread = placed.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


"""Files of token ids made of independent zstandard frames.

A file holds documents in ascending ``doc_id`` order (NULL last, ties by
text).  Each frame is a zstandard frame of its own with the ids of some whole
documents as little-endian 16-bit or 32-bit numbers.  The last frame before
the seek table is the directory: the id, frame and length of every document.  The seek table is
a skippable frame in zstandard's seekable format: compressed size, size and
checksum of every frame.  A reader opens the tail, then only the frames it needs.

A task writes its file under a fresh name and reports it in a manifest row;
files of lost or repeated attempts are in no manifest and are never read.

Defined results: a NULL or empty text is the end id alone; an empty table gives no files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenospark.llm.tables import read_table, stored
from phenospark.llm.tokens import WordEncoder, tokenizer_path

VOCABULARY = "word_bpe_49k.json"
FRAME_IDS = 100_000
FILE_DOCUMENTS = 5_000
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
DIRECTORY = np.dtype([("doc_id", "<i8"), ("null_id", "u1"), ("frame", "<u4"), ("n", "<i8")])


class TokenFileWriter:
    """Writes one file, a frame at a time."""

    def __init__(self, sink, wide: bool = False, frame_ids: int = FRAME_IDS):
        self.sink, self.frame_ids = sink, frame_ids
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.entries: list[tuple[int, int, int]] = []
        self.directory: list[tuple[int, bool, int, int]] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.directory.append((doc_id or 0, doc_id is None, len(self.entries), len(ids)))
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        if self.n_waiting >= self.frame_ids:
            self._end_frame()

    def _end_frame(self) -> None:
        if self.waiting:
            self._frame(np.concatenate(self.waiting).tobytes())
            self.waiting, self.n_waiting = [], 0

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.sink.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        self._end_frame()
        self._frame(bytes([self.dtype.itemsize]) + np.array(self.directory, DIRECTORY).tobytes())
        table = b"".join(ENTRY.pack(*e) for e in self.entries)
        # 0x80: the entries carry checksums.
        table += FOOTER.pack(len(self.entries), 0x80, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads single documents or whole files; ``source`` is a seekable binary file."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        count, _, magic = FOOTER.unpack(self._at(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table = self._at(end - FOOTER.size - count * ENTRY.size, count * ENTRY.size)
        self.entries = list(ENTRY.iter_unpack(table))
        self.starts = np.concatenate([[0], np.cumsum([e[0] for e in self.entries])])
        head = self._frame(count - 1)
        self.dtype = np.dtype(f"<u{head[0]}")
        self.directory = np.frombuffer(head, DIRECTORY, offset=1)

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _frame(self, i: int) -> bytes:
        packed, size, checksum = self.entries[i]
        data = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[i]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) in the file's order; frames without a wanted document stay packed."""
        rows = self.directory
        for frame in np.unique(rows["frame"] if wanted is None else rows["frame"][np.isin(rows["doc_id"], list(wanted))]):
            data, at = np.frombuffer(self._frame(int(frame)), self.dtype), 0
            for doc_id, null_id, _, n in rows[rows["frame"] == frame].tolist():
                if wanted is None or (doc_id in wanted and not null_id):
                    yield None if null_id else doc_id, data[at : at + n].astype("<u4")
                at += n


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, file_documents: int = FILE_DOCUMENTS) -> DataFrame:
    """Encode all documents into files in ``folder``; returns the manifest (``file_no, path, n_tokens``)."""
    files = max(1, -(-documents.count() // file_documents))
    # The hash parts ties, so that rows without an id spread as well.
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.col("text")]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, out, total, number = WordEncoder.of(tokenizer), None, 0, 0
        filesystem, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            if out is None and len(batch):
                number = int(batch["part"].iloc[0])
                path = f"{root}/{uuid.uuid4().hex}.ids.zst"
                filesystem.create_dir(root, recursive=True)
                sink = filesystem.open_output_stream(path, compression=None)
                out = TokenFileWriter(sink, wide=encoder.tokenizer.get_vocab_size() > 1 << 16)
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.document(text)
                out.add(None if pd.isna(doc_id) else int(doc_id), ids)
                total += len(ids)
        if out is not None:
            out.close()
            sink.close()
            yield pd.DataFrame({"file_no": [number], "path": [path], "n_tokens": [total]})

    ranged = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(files, *order[:2])
    ranged = ranged.sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    return stored(ranged.mapInPandas(write, "file_no int, path string, n_tokens long"), "token-file-manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids_crc32``."""
    before = F.sum("n_tokens").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("start", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows = []
                with filesystem.open_input_file(path) as source:
                    for doc_id, ids in TokenFileReader(source).documents():
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    spread = files.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "file_no")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token ids and read back from the files."""
    # Spark tells the file system of the shared folder, which its name may leave to the cluster's default.
    beside = stored(spark.range(1), "token-files").inputFiles()[0]
    folder = f"{beside.rpartition('/')[0]}/ids"
    manifest = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path(VOCABULARY), folder)
    return read_token_files(manifest, folder)

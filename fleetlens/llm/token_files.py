"""Token ids in seekable zstandard files.

A file holds one independent zstandard frame for each document: its ids as
unsigned 32-bit little-endian numbers, with an end id. Behind them a skippable
frame lists the document ids, and a seek table closes the file: compressed and
decompressed size and a checksum (low half of XXH64) for every frame. The
layout is zstandard's seekable format, so any zstandard tool can decompress the
whole file, and a reader that knows the table fetches single documents.

Documents are sorted by id over all files, so the number of ids before a
document follows from the sizes alone.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.bpe import WordTable, read_vocabulary
from fleetlens.llm.storage import stored
from fleetlens.session import job_folder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("id", "<i8"), ("named", "u1")])
END_ID = 2
ROWS = 10_000


class TokenFileWriter:
    """Writes documents to an open binary stream, one frame each."""

    def __init__(self, out):
        self.out, self.entries, self.documents = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype("<u4", copy=False).tobytes()
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.documents.append((doc_id or 0, doc_id is not None))

    def finish(self) -> None:
        listed = np.array(self.documents, DOCUMENT).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(listed)) + listed)
        table = np.array([*self.entries, (8 + len(listed), 0, 0)], ENTRY)
        end = struct.pack("<IBI", len(table), HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, table.nbytes + len(end)) + table.tobytes() + end)


class TokenFileReader:
    """Reads single documents from an open, seekable binary file."""

    def __init__(self, file):
        self.file = file
        file.seek(0, 2)
        size = file.tell()
        file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable token file")
        file.seek(size - 9 - frames * ENTRY.itemsize)
        self.entries = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype="i8")])
        file.seek(int(self.starts[-2]) + 8)
        self.documents = np.frombuffer(file.read(int(self.entries["compressed"][-1]) - 8), DOCUMENT)
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.documents)

    def doc_id(self, n: int) -> int | None:
        return int(self.documents["id"][n]) if self.documents["named"][n] else None

    def tokens(self, n: int) -> np.ndarray:
        """The ids of document ``n`` of the file. Only its frame is read."""
        size, checksum = int(self.entries["size"][n]), self.entries["checksum"][n]
        self.file.seek(int(self.starts[n]))
        data = self.decompressor.decompress(self.file.read(int(self.entries["compressed"][n])), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {n} of the file is damaged")
        return np.frombuffer(data, "<u4")


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its file system, which is Spark's default one if none is given."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str | None = None, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode the documents and write them to ``folder`` in ascending id, null
    first, one file for each partition. Returns the table of files: ``place``
    in the order of the corpus, ``path``, ``documents`` and ``tokens``.

    Null and empty texts are written with the end id alone. Rows with equal
    ids are ordered by their text's hash. No documents, no files. A task that
    runs again writes a file of a new name; only files in the table count."""
    vocabulary, folder = read_vocabulary(vocabulary_path), _qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        place, table, writer, documents, tokens = TaskContext.get().partitionId(), WordTable.of(vocabulary), None, 0, 0
        path = f"{place:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if writer is None and batch.num_rows:
                target.create_dir(root)
                writer = TokenFileWriter(target.open_output_stream(f"{root}/{path}", compression=None))
            for doc_id, ids in zip(batch.column(0).to_pylist(), table.encode(batch.column(1)), strict=True):
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
                documents, tokens = documents + 1, tokens + len(ids) + 1
        if writer:
            writer.finish()
            writer.out.close()
            yield pa.RecordBatch.from_pydict({"place": [place], "path": [f"{folder}/{path}"], "documents": [documents], "tokens": [tokens]})

    order = [F.col(id_col), F.xxhash64(text_col)]
    ranged = docs.select(F.col(id_col).cast("long").alias(id_col), text_col).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.mapInArrow(write, "place long, path string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: its id, ``start`` (ids of all documents
    before it) and its ``token_ids`` as unsigned 32-bit little-endian numbers."""
    before = F.sum("tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))  # one row for each file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                source, name = fs.FileSystem.from_uri(path)
                with source.open_input_file(name) as file:
                    reader = TokenFileReader(file)
                    for at in range(0, len(reader), ROWS // 10):
                        rows = range(at, min(at + ROWS // 10, len(reader)))
                        found = [reader.tokens(n) for n in rows]
                        sizes = np.array([len(x) for x in found])
                        starts = start + np.cumsum(sizes) - sizes
                        start += int(sizes.sum())
                        yield pa.RecordBatch.from_arrays([pa.array([reader.doc_id(n) for n in rows], pa.int64()), pa.array(starts, pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], [id_col, "start", "token_ids"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "path").mapInArrow(read, f"`{id_col}` long, start long, token_ids binary")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` to token files, read them back, and return each
    document's place, length and checksum as read."""
    files = write_token_files(read_table(spark, folder, "documents"), job_folder(spark, "corpus-token-ids"))
    return read_token_files(files).select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))

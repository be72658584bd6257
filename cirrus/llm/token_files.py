"""Token-id files: texts encoded and packed as patched frame-of-reference blocks.

A file holds the ids of consecutive documents, each followed by an end id. Ids are cut into
blocks of BLOCK; a block stores its least id once and the others as differences from it, packed
at the bit width that fits all but a few of them. The high bits of those few are stored apart,
as a list of positions and values. An index of block starts lets a reader decode any stretch.

File layout, little-endian:
  magic "PFOR", version u32, ids u64, documents u64, blocks u64
  document index: u64 end of each document, counted in ids
  block index: u64 byte offset of each block, from the start of the blocks, and the total size
  blocks: least u32, width u8, exceptions u16, padding u8; packed low bits;
          exception positions u16 each; exception high bits u32 each
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.encoding import worker_cache

MAGIC, VERSION = b"PFOR", 1
FILE_NAME = "ids-%06d.pfor"
BLOCK = 1024
FITTING = 95
"""Percentile of the differences that the packed width of a block must hold."""


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most BLOCK ids."""
    least = ids.min()
    rest = (ids - least).astype(np.uint32)
    width = int(np.percentile(rest, FITTING, method="higher")).bit_length()
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    odd = np.flatnonzero(high)
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return b"".join((
        np.uint32(least).tobytes(),
        bytes([width]),
        np.uint16(len(odd)).tobytes(),
        b"\0",
        np.packbits(bits.astype(np.uint8), bitorder="little").tobytes(),
        odd.astype("<u2").tobytes(),
        high[odd].astype("<u4").tobytes(),
    ))


def unpack_block(data: bytes, count: int) -> np.ndarray:
    least, width = int.from_bytes(data[:4], "little"), data[4]
    odd = int.from_bytes(data[5:7], "little")
    end = 8 + -(-count * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, end - 8, 8), count=count * width, bitorder="little")
    ids = bits.reshape(count, width).astype(np.uint32) @ (np.uint32(1) << np.arange(width, dtype=np.uint32))
    at = np.frombuffer(data, "<u2", odd, end)
    ids[at] |= np.frombuffer(data, "<u4", odd, end + 2 * odd) << np.uint32(width)
    return ids + np.uint32(least)


class TokenFileWriter:
    """Packs ids as they come; only packed blocks and the document index are held."""

    def __init__(self) -> None:
        self.ends: list[int] = []
        self.blocks: list[bytes] = []
        self.total = 0
        self.waiting: list[np.ndarray] = []
        self.waits = 0

    def add(self, ids: np.ndarray) -> None:
        self.total += len(ids)
        self.ends.append(self.total)
        self.waiting.append(ids)
        self.waits += len(ids)
        if self.waits >= 64 * BLOCK:
            self._pack(self.waits // BLOCK * BLOCK)

    def _pack(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        self.blocks += [pack_block(ids[i : min(i + BLOCK, count)]) for i in range(0, count, BLOCK)]
        self.waiting, self.waits = [ids[count:]], len(ids) - count

    def parts(self) -> Iterator[bytes]:
        """The whole file, piece by piece."""
        self._pack(self.waits)
        yield MAGIC + np.uint32(VERSION).tobytes() + np.array([self.total, len(self.ends), len(self.blocks)], "<u8").tobytes()
        yield np.array(self.ends, "<u8").tobytes()
        yield np.concatenate([[0], np.cumsum([len(x) for x in self.blocks])]).astype("<u8").tobytes()
        yield from self.blocks


def read_documents(file) -> Iterator[np.ndarray]:
    """The ids of each document of an open token file, decoding one block at a time."""
    head = file.read(32)
    if head[:4] != MAGIC or int.from_bytes(head[4:8], "little") != VERSION:
        raise ValueError("not a token file of this version")
    total, documents, blocks = np.frombuffer(head, "<u8", 3, 8).tolist()
    ends = np.frombuffer(file.read(8 * documents), "<u8").tolist()
    offsets = np.frombuffer(file.read(8 * (blocks + 1)), "<u8").tolist()
    ready, held, done = [], 0, 0
    block = 0
    for end in ends:
        while done + held < end:
            ready.append(unpack_block(file.read(offsets[block + 1] - offsets[block]), min(BLOCK, total - block * BLOCK)))
            held += len(ready[-1])
            block += 1
        ids = np.concatenate(ready) if ready else np.empty(0, np.uint32)
        size = end - done
        yield ids[:size]
        ready, held, done = [ids[size:]], held - size, end


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: list[Column] | None = None,
) -> DataFrame:
    """Encode every text and write the ids below `folder`, by `order` or else by ascending document ids.

    `folder` is a path that all executors see. Each task writes one file for a range of ids;
    a retried task writes the same file again, and it appears only when complete. Null texts
    count as empty, rows without an id come first, rows with one id in the order of their
    texts. Returns one row per document, landed before it returns: `doc_id`, `file`, and
    `position`, its number within the file. The ids are those of the tokenizers library
    without added tokens, then `end_id`.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_cache(shared.value, "ids", bytes)
        end = np.uint32(end_id).tobytes()
        name = FILE_NAME % TaskContext.get().partitionId()
        out = TokenFileWriter()
        for batch in batches:
            first = len(out.ends)
            for text in batch.column(1).to_pylist():
                out.add(np.frombuffer(known.whole(text or "") + end, "<u4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * batch.num_rows, pa.string()), pa.array(range(first, len(out.ends)), pa.int64())],
                ["doc_id", "file", "position"],
            )
        if out.ends:
            system, path = _file_system(folder)
            system.create_dir(path, recursive=True)
            partial = f"{path}/.{name}.{TaskContext.get().taskAttemptId()}"
            with system.open_output_stream(partial) as file:
                for part in out.parts():
                    file.write(part)
            system.move(partial, f"{path}/{name}")

    doc_id = F.col(f"`{id_column}`").cast("long")
    keys = {f"order_{i}": key for i, key in enumerate(order or [doc_id])}
    rows = docs.select(doc_id.alias("doc_id"), F.col(f"`{text_column}`").alias("text"), *(key.alias(name) for name, key in keys.items()))
    index = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "text").mapInArrow(write, "doc_id long, file string, position long")
    path = posixpath.join(folder, "index")
    index.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def read_token_files(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """Every document of the token files below `folder`, as read back from them.

    Returns `file`, `position`, `n_tokens` and `ids_crc32`, the CRC-32 of all its ids as
    little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(f"{path}/{name}") as file:
                    rows = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in read_documents(file)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * len(rows), pa.string()),
                        pa.array(range(len(rows)), pa.int64()),
                        pa.array([n for n, _ in rows], pa.int64()),
                        pa.array([crc for _, crc in rows], pa.int64()),
                    ],
                    ["file", "position", "n_tokens", "ids_crc32"],
                )

    # One task a file. The table of file names has a row for each writing task, so it is small.
    files = index.select("file").distinct()
    last = files.agg(F.max("file")).first()[0]
    count = int(last[4:-5]) + 1 if last else 1
    each = spark.range(0, count, 1, count).select(F.format_string(FILE_NAME, "id").alias("file"))
    return each.join(F.broadcast(files), "file", "left_semi").mapInArrow(read, "file string, position long, n_tokens long, ids_crc32 long")


def encode_corpus(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, order: list[Column] | None = None
) -> DataFrame:
    """Write the token files of `docs` and return what reading them back gives per document.

    Returns `doc_id`, `start` (ids of all documents before it), `n_tokens` (with the end id),
    `ids_crc32`, `file` and `position`.
    """
    spark = docs.sparkSession
    index = write_token_files(docs, tokenizer_file, folder, end_id, order=order)
    path = posixpath.join(folder, "read-back")
    read_token_files(spark, folder, index).write.parquet(path)
    back = spark.read.parquet(path)
    return _with_starts(index.join(back, ["file", "position"]))


def _with_starts(rows: DataFrame) -> DataFrame:
    """Adds each document's first id position: a running sum within its file, after earlier files."""
    from pyspark.sql import Window

    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = files.select("file", (F.sum("ids").over(Window.orderBy("file")) - F.col("ids")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("position")) - F.col("n_tokens")
    return (
        rows.withColumn("within", within)
        .join(before, "file")
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "file", "position")
    )

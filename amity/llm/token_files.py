"""Token-id files: ids packed at the fixed width that the vocabulary needs.

A file holds the documents of one range of ``doc_id``, in order::

    magic "TOKBITS1", then as unsigned 64-bit integers: bits per id, ids per
    block, ids, documents
    doc_id of each document (signed 64-bit), ids of each document (unsigned 64-bit)
    byte offset of each block, counted from the first block (unsigned 64-bit)
    the blocks: ids as consecutive bit fields, lowest bits first

Every block starts on a byte, so any range of ids can be read by itself.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.llm.tables import file_system, load, slices, stored
from amity.llm.tokens import AT_ONCE, Encoder, with_end
from amity.session import work_path

MAGIC = b"TOKBITS1"
BLOCK = 1 << 16  # ids, a multiple of 64


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as bit fields of ``width`` bits; 64 ids fill ``width`` 64-bit words."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), width), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return out.astype("<u8").tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """The ids of whole 64-id groups; the caller cuts off what pads the last one."""
    words = np.frombuffer(data, "<u8").reshape(-1, width)
    out = np.empty((len(words), 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, i] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return (out & np.uint64((1 << width) - 1)).astype(np.uint32).reshape(-1)


def write_file(url: str, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, width: int) -> None:
    blocks = [pack(ids[i:i + BLOCK], width) for i in range(0, len(ids), BLOCK)]
    offsets = np.cumsum([0, *map(len, blocks)])[:-1]
    system, path = file_system(url)
    system.create_dir(os.path.dirname(path), recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        out.write(MAGIC + np.array([width, BLOCK, len(ids), len(doc_ids)], "<u8").tobytes())
        out.write(doc_ids.astype("<i8").tobytes() + counts.astype("<u8").tobytes() + offsets.astype("<u8").tobytes())
        for block in blocks:
            out.write(block)


class TokenFile:
    """Random access to the ids of a written file."""

    def __init__(self, url: str):
        system, path = file_system(url)
        self.file = system.open_input_file(path)
        head = self.file.read(len(MAGIC) + 32)
        if head[:len(MAGIC)] != MAGIC:
            raise ValueError(f"not a token file: {url}")
        self.width, self.block, self.n_ids, n_docs = np.frombuffer(head, "<u8", offset=len(MAGIC)).tolist()
        self.doc_ids = np.frombuffer(self.file.read(8 * n_docs), "<i8")
        self.counts = np.frombuffer(self.file.read(8 * n_docs), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(self.file.read(8 * -(-self.n_ids // self.block)), "<u8").astype(np.int64)
        self.base = self.file.tell()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``, reading only the blocks that hold them."""
        if stop <= start:
            return np.empty(0, np.uint32)
        a, b = start // self.block, -(-stop // self.block)
        self.file.seek(self.base + int(self.offsets[a]))
        size = int(self.offsets[b] - self.offsets[a]) if b < len(self.offsets) else None
        out = unpack(self.file.read(size) if size else self.file.read(), self.width)
        return out[start - a * self.block:stop - a * self.block]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``doc_id``, first id and ids of each document, reading block after block."""
        ends = np.cumsum(self.counts)
        at = 0
        while at < len(ends):
            start = int(ends[at] - self.counts[at])
            last = max(at + 1, int(np.searchsorted(ends, start + 16 * self.block, "right")))
            ids = self.ids(start, int(ends[last - 1]))
            for i in range(at, last):
                a = int(ends[i] - self.counts[i])
                yield int(self.doc_ids[i]), a, ids[a - start:int(ends[i]) - start]
            at = last


def write_token_files(documents: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write the ids of all ``documents`` in ascending ``doc_id`` order under ``folder``, an URL.

    Returns one row per file: ``url, first_doc_id, n_docs, n_ids``.  Only files
    in this table count: a task that was lost and run again wrote another one.
    Each document ends with id 0.  Null texts are empty; rows that repeat a
    ``doc_id`` are all written, next to each other.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Encoder(tokenizer)
        width = max(1, (tokens.tokenizer.get_vocab_size() - 1).bit_length())
        doc_ids, counts, ids = [], [], []
        for whole in batches:
            for b in slices(whole, "text", AT_ONCE):
                some, n = with_end(*tokens.encode(b["text"]))
                ids.append(some.astype(np.uint16) if width <= 16 else some)
                counts.append(n)
                doc_ids.append(b["doc_id"].to_numpy())
        if doc_ids:
            url = f"{folder}/{uuid.uuid4().hex}.tokens"
            all_docs, all_ids = np.concatenate(doc_ids), np.concatenate(ids)
            write_file(url, all_docs, np.concatenate(counts), all_ids, width)
            yield pa.record_batch({"url": pa.array([url]), "first_doc_id": pa.array([int(all_docs[0])], pa.int64()),
                                   "n_docs": pa.array([len(all_docs)], pa.int64()),
                                   "n_ids": pa.array([len(all_ids)], pa.int64())})
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "url string, first_doc_id long, n_docs long, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """For each document of ``files``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for url, base in zip(b["url"].to_pylist(), b["base"].to_pylist()):
                rows = [(d, base + a, len(x), zlib.crc32(x.astype("<u4").tobytes()))
                        for d, a, x in TokenFile(url).documents()]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])
    # One row per file, so a window over all of them is small.
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("url", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return based.repartition(max(1, files.count()), "url").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to packed files and report what the files hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(load(spark, folder, "documents"), tokenizer, work_path(spark, "tokens")))

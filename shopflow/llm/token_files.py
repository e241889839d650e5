"""Token ids of a corpus in compressed, searchable files.

Documents are tokenized in the order of their ids and written as shards of a
few million tokens.  A shard keeps its tokens as a *wavelet matrix*: one plane
of bits for each binary digit of a token id, from the highest on, where every
plane lists the tokens sorted by the digits before.  Counting bits in the planes gives
the token at any place, the number of times a token occurs before a place, and
the place of its n-th occurrence, all without unpacking the tokens.

A shard file holds a line of JSON (``version``, ``tokens``, ``documents``,
``planes``: bytes of each) and then, each compressed with Zstandard, the
documents' ids, their numbers of tokens (both 64-bit) and the bit planes.
All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.llm.tokens import token_cache
from shopflow.llm.words import SLICE_BYTES, slices
from shopflow.operators.sequence import exclusive_prefix_sum

SHARD_TOKENS = 1 << 22
READ_TOKENS = 1 << 20


class WaveletMatrix:
    """A sequence of token ids as bit planes that can be counted in."""

    def __init__(self, size: int, planes: list[np.ndarray]) -> None:
        self.size, self.planes = size, planes  # 64 tokens to a word, lowest bit first
        self.before = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in planes]
        self.zeros = [size - int(b[-1]) for b in self.before]

    @staticmethod
    def build(ids: np.ndarray) -> WaveletMatrix:
        planes, digits = [], int(ids.max(initial=0)).bit_length() or 1
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in range(digits - 1, -1, -1):
            ones = (ids >> digit & 1).astype(bool)
            packed = np.zeros((len(ids) // 64 + 1) * 8, dtype=np.uint8)
            packed[:-(-len(ids) // 8)] = np.packbits(ones, bitorder="little")
            planes.append(packed.view("<u8"))
            ids = np.concatenate((ids[~ones], ids[ones]))
        return WaveletMatrix(len(ids), planes)

    def _ones(self, plane: int, at: np.ndarray) -> np.ndarray:
        """How many bits are set before each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[plane][word] + np.bitwise_count(self.planes[plane][word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def _step(self, plane: int, at: np.ndarray, one) -> np.ndarray:
        """Where the tokens with bit ``one`` before each place end in the next plane."""
        ones = self._ones(plane, at)
        return np.where(one, self.zeros[plane] + ones, at - ones)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at some places."""
        at, ids = np.asarray(at, dtype=np.int64), np.zeros(len(at), dtype=np.uint32)
        for k, plane in enumerate(self.planes):
            one = plane[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
            ids = ids << np.uint32(1) | one.astype(np.uint32)
            at = self._step(k, at, one > 0)
        return ids

    def _range(self, token: int, end: np.ndarray) -> tuple[int, np.ndarray]:
        """Where a token's occurrences begin in the last order, and where those before ``end`` end."""
        edges = np.concatenate(([0], np.asarray(end, dtype=np.int64)))
        for k in range(len(self.planes)):
            edges = self._step(k, edges, token >> (len(self.planes) - 1 - k) & 1)
        return int(edges[0]), edges[1:]

    def count(self, token: int, end: np.ndarray) -> np.ndarray:
        """How often a token occurs before each place."""
        if token >> len(self.planes):
            return np.zeros(len(end), dtype=np.int64)
        first, ends = self._range(token, end)
        return ends - first

    def places(self, token: int) -> np.ndarray:
        """All places of a token, in order."""
        if token >> len(self.planes) or not self.size:
            return np.empty(0, dtype=np.int64)
        first, (end,) = self._range(token, [self.size])
        at = np.arange(first, end)
        for k in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - k) & 1
            at = self._select(k, at - self.zeros[k] if one else at, one)
        return at

    def _select(self, plane: int, number: np.ndarray, one: int) -> np.ndarray:
        """The places of the bits ``one`` with these numbers, from 0."""
        before = self.before[plane] if one else np.arange(len(self.before[plane])) * 64 - self.before[plane]
        word = np.searchsorted(before, number, "right") - 1
        bits = self.planes[plane][word] if one else ~self.planes[plane][word]
        left, at = number - before[word], np.zeros(len(number), dtype=np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            up = left >= low
            left, at = left - np.where(up, low, 0), at + np.where(up, width, 0)
            bits = np.where(up, bits >> np.uint64(width), bits)
        return word * 64 + at

    def tokens(self) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            ones = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").astype(bool)
            up = np.empty_like(ids)
            up[~ones], up[ones] = ids[:zeros], ids[zeros:] | ids.dtype.type(1 << digit)
            ids = up
        return ids.astype("<u4")


def pack_shard(documents: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a shard file."""
    parts = [documents.astype("<i8"), sizes.astype("<i8"), *WaveletMatrix.build(ids).planes]
    packed = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in parts]
    head = {"version": 1, "tokens": len(ids), "documents": len(documents), "planes": [len(p) for p in packed]}
    return b"".join([json.dumps(head).encode(), b"\n", *packed])


def open_shard(path: str) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their numbers of tokens, and the tokens of a shard file."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_stream(name, compression=None) as file:
        data = file.read()
    line, _, body = data.partition(b"\n")
    head = json.loads(line)
    size, rows, at, parts = head["tokens"], head["documents"], 0, []
    for k, length in enumerate(head["planes"]):
        plain = rows * 8 if k < 2 else (size // 64 + 1) * 8
        parts.append(np.frombuffer(pa.decompress(body[at:at + length], plain, "zstd", asbytes=True), "<i8" if k < 2 else "<u8"))
        at += length
    return parts[0], parts[1], WaveletMatrix(size, parts[2:])


def _write(folder: str, tokenizer: str, end_id: int, shard_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache, task = token_cache(tokenizer), TaskContext.get()
        system, base = fs.FileSystem.from_uri(folder)
        kept, held, shards = [], 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal kept, held, shards
            documents, sizes, ids = (np.concatenate(x) for x in zip(*kept))
            name = f"tokens-{task.partitionId():06d}-{shards:06d}-{task.taskAttemptId()}.wavelet"
            with system.open_output_stream(f"{base}/{name}", compression=None) as file:
                file.write(pack_shard(documents, sizes, ids))
            row = {"path": [f"{folder}/{name}"], "shard": pa.array([(task.partitionId() << 20) + shards], pa.int64()),
                   "documents": pa.array([len(documents)], pa.int64()), "tokens": pa.array([len(ids)], pa.int64())}
            kept, held, shards = [], 0, shards + 1
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for part in slices(batch, "text", min(SLICE_BYTES, shard_tokens)):
                ids, sizes = cache.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                kept.append((part.column("id").to_numpy(zero_copy_only=False), sizes + 1, ids))
                held += len(ids)
                if held >= shard_tokens:
                    yield flush()
        if kept:
            yield flush()
    return write


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write all documents' token ids into ``folder``, in ascending order of document ids.

    Each document is its text's ids and then ``end_id``; null and empty texts
    are one ``end_id``.  Rows with the same id stay in the order they are read
    in; rows without an id are left out, since nothing could find them again.
    ``tokenizer`` is a file that every worker can open, ``folder`` one that
    pyarrow can write to from every worker.  A shard ends after the slice of
    documents that brings it to ``shard_tokens``.

    Returns the files in order: ``path``, ``shard`` (rising, with gaps),
    ``documents``, ``tokens`` and ``start`` (tokens in all files before).  A task
    that ran twice leaves files that are not listed.
    """
    system, base = fs.FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.monotonically_increasing_id().alias("place"),
                            F.col(text_column).alias("text")).where("id is not null")
    rows = rows.repartitionByRange("id", "place").sortWithinPartitions("id", "place").select("id", "text")
    shards = stored(rows.mapInArrow(_write(folder, tokenizer, end_id, shard_tokens),
                                    "path string, shard long, documents long, tokens long"), "token-files")
    return exclusive_prefix_sum(shards.withColumn("all", F.lit(0)), "all", "shard", "tokens", "start", 1 << 30).drop("all")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            documents, sizes, matrix = open_shard(path)
            ids, ends = matrix.tokens(), np.cumsum(sizes)
            group = (ends - sizes) // READ_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(ends)]
            for lo, hi in zip(cuts, cuts[1:]):
                first = ends[lo] - sizes[lo]
                offsets = np.concatenate(([0], ends[lo:hi] - first)) * 4
                data = ids[first:ends[hi - 1]]
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(documents[lo:hi]), "start": pa.array(before + ends[lo:hi] - sizes[lo:hi]),
                    "n_tokens": pa.array(sizes[lo:hi]),
                    "ids": pa.LargeBinaryArray.from_buffers(pa.large_binary(), hi - lo, [
                        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())})


def _by_file(shards: DataFrame) -> DataFrame:
    """A task for each file."""
    return shards.select("path", "start", "shard").repartitionByRange(max(1, shards.count()), "shard")


def read_token_files(shards: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every document in the files: ``id_column``, ``start`` (tokens of all documents before), ``n_tokens`` and
    ``ids`` (little-endian 32-bit integers)."""
    found = _by_file(shards).mapInArrow(_read, "id long, start long, n_tokens long, ids binary")
    return found.withColumnRenamed("id", id_column)


def find_token(shards: DataFrame, token: int, id_column: str = "doc_id") -> DataFrame:
    """Each occurrence of a token: ``id_column`` and ``place`` (from 0 in its document), without unpacking the files."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                documents, sizes, matrix = open_shard(path)
                at, ends = matrix.places(token), np.cumsum(sizes)
                row = np.searchsorted(ends, at, "right")
                yield pa.RecordBatch.from_pydict({"id": pa.array(documents[row]), "place": pa.array(at - (ends - sizes)[row])})
    return _by_file(shards).mapInArrow(find, "id long, place long").withColumnRenamed("id", id_column)


def count_token(shards: DataFrame, token: int, id_column: str = "doc_id") -> DataFrame:
    """How often each document holds a token: ``id_column``, ``n``; documents without it are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                documents, sizes, matrix = open_shard(path)
                n = np.diff(matrix.count(token, np.cumsum(sizes)), prepend=0)
                yield pa.RecordBatch.from_pydict({"id": pa.array(documents[n > 0]), "n": pa.array(n[n > 0])})
    return _by_file(shards).mapInArrow(count, "id long, n long").withColumnRenamed("id", id_column)

"""Words of whole texts as arrays of 64-bit hashes, without a Python object per word.

A batch of texts is read as one UTF-8 byte buffer.  A table of 256 entries
says which bytes belong to words (and folds case), prefix sums of a
polynomial hash then give the hash of every word at once.  Memory is bounded
by cutting batches into slices of a few megabytes; one longer text is a slice
of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ np.uint64((seed * _ODD) & _MASK)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64), 1)
_BASE = 0xD1342543DE82EF95
_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        n = max(size, BLOCK)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(n, base, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers[:] = tables
    return _powers[0], _powers[1]


@dataclass(frozen=True)
class Alphabet:
    """Which bytes make up words, and the hash code of each byte."""

    inside: np.ndarray
    codes: np.ndarray
    kinds: np.ndarray | None = None  # words also end between two bytes of different kinds; 0 ends none

    @staticmethod
    def build(separators: bytes, fold_case: bool, kinds: np.ndarray | None = None) -> Alphabet:
        inside = np.ones(256, dtype=bool)
        inside[list(separators)] = False
        codes = _BYTE_CODES.copy()
        if fold_case:
            codes[65:91] = codes[97:123]
        return Alphabet(inside, codes, kinds)


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Words:
    """The words of some texts: hashes, byte spans in ``data``, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and the offset of each text in it; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.empty(0, np.uint8)
    return body, at - at[0]


def release_memory() -> None:
    """Give freed memory back to the system: workers outlive their tasks and share an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows whose texts hold about ``most`` bytes."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes.astype(np.int64)) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        for at in range(lo, hi, rows):
            yield batch.slice(at, min(rows, hi - at))
    release_memory()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Hashes of byte spans that follow each other, from the code of each byte."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + BLOCK, "right")))
        origin = starts[lo]
        size = int(ends[hi - 1] - origin)
        powers, inverse = _power_tables(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(codes[data[origin:origin + size]] * powers[:size], out=sums[1:])
        a, b = starts[lo:hi] - origin, ends[lo:hi] - origin
        hashes[lo:hi] = mix((sums[b] - sums[a]) * inverse[a], 2)
        lo = hi
    return hashes


def find_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Split whole texts into words and hash each word."""
    data, at = utf8_buffer(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = alphabet.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = ~inside
    closes[1:] &= inside[:-1]
    closes[0] = False
    if alphabet.kinds is not None and len(data):
        kind = alphabet.kinds[data]
        turns = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        begins[1:-1] |= turns
        closes[1:-1] |= turns
    edges = at[(at > 0) & (at < len(data))]  # a text's end also ends its last word
    begins[edges] = inside[edges]
    closes[edges] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes)
    hashes = span_hashes(data, starts, ends, alphabet.codes)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, at))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words by first word, and whether all of them are in one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=bool)
    out = np.zeros(n, dtype=np.uint64)
    body = out[:n - size + 1]
    for k in range(size):
        body *= np.uint64(_BASE)
        body += words.hashes[k:n - size + 1 + k]
    whole = np.arange(n) + size <= np.repeat(words.first[1:], words.counts)
    return mix(out, 3), whole


def text_numbers(words: Words) -> np.ndarray:
    """For every word, the number of its text within the slice."""
    return np.repeat(np.arange(len(words.counts)), words.counts)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, dtype=np.int64)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total)


def covered(marks: np.ndarray, size: int) -> np.ndarray:
    """Which positions lie within ``size`` positions from a mark on; marks never reach over a text's end."""
    steps = np.zeros(len(marks) + 1, dtype=np.int32)
    at = np.flatnonzero(marks)
    np.add.at(steps, at, 1)
    np.subtract.at(steps, np.minimum(at + size, len(marks)), 1)
    return np.cumsum(steps[:-1]) > 0


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """Per text, its kept words joined by one space."""
    text = text_numbers(words)[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    steps = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, ends, 1)
    taken = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    more = np.concatenate((text[1:] == text[:-1], [False]))[:len(text)]
    data = words.data.copy()
    data[ends[more]] = 0x20  # the byte after a word, if its text goes on
    taken[ends[more]] = True
    sizes = np.bincount(text, weights=ends - starts + more, minlength=len(words.counts)).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[taken]))

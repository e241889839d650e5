"""Remove passages that an earlier document already holds, however the documents differ elsewhere.

A window is ``window`` consecutive words.  Every word covered by a window
whose words also start in a document with a smaller id is removed.

Comparing all windows of a corpus would shuffle one hash per word.  Instead
only short word groups at *anchor* positions are compared first: positions
whose remainder modulo 7 is 0, 1 or 3.  Any two remainders differ by the
difference of two of these, so two copies of a window always share a group
that is anchored in both.  Only windows around shared anchors are then
extended to full windows and compared exactly.

Documents are dealt into pieces of a few megabytes.  A piece sends each
bucket of hashes one row with what it has there, so a passage that stands in
a third of all documents costs one entry per piece, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import by_bucket, gathered, stored, text_bytes
from shopflow.llm.words import WHITE_SPACE, Alphabet, Words, covered, find_words, kept_texts, text_numbers, windows

PERIOD = 7
COVER = (0, 1, 3)
PIECE_BYTES = 6_000_000
BUCKET_BYTES = 24_000_000
_WORDS = Alphabet.build(WHITE_SPACE, fold_case=False)
_LAST = np.iinfo(np.int64).max


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; a document without one comes after all others."""
    return table.column("id").fill_null(_LAST).to_numpy()


def _anchors(words: Words, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchored word groups: first word, bucket, and a fingerprint within the bucket."""
    hashes, whole = windows(words, window - PERIOD + 1)
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    at = np.flatnonzero(whole & np.isin(place % PERIOD, COVER))
    value = hashes[at] >> np.uint64(8)
    return at, (value % np.uint64(buckets)).astype(np.int64), (value // np.uint64(buckets)).astype(np.uint32)


def _send_anchors(window: int, buckets: int):
    def send(key: tuple, table: pa.Table) -> pa.Table:
        words = find_words(table.column("text"), _WORDS)
        at, bucket, mark = _anchors(words, window, buckets)
        full = (bucket.astype(np.uint64) << np.uint64(32)) | mark
        order = np.argsort(full, kind="stable")
        full, text = full[order], text_numbers(words)[at][order]
        same = full[1:] == full[:-1]
        first = np.concatenate(([True], ~same))[:len(full)]
        group = np.cumsum(first) - 1
        twice = np.zeros(int(first.sum()), dtype=bool)
        twice[group[1:][same & (text[1:] != text[:-1])]] = True  # in two texts of this piece
        full = np.repeat(full[first], 1 + twice)
        rows = list(by_bucket((full >> np.uint64(32)).astype(np.int64), full.astype(np.uint32)))
        return pa.table({"piece": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "bucket": pa.array([b for b, _ in rows], pa.int64()),
                         "marks": pa.array([v[0] for _, v in rows], pa.binary())})
    return send


def _shared_anchors(key: tuple, table: pa.Table) -> pa.Table:
    """Of one bucket, each piece's fingerprints that two or more texts have."""
    marks, row = gathered(table.column("marks").to_pylist(), np.uint32)
    values, group, counts = np.unique(marks, return_inverse=True, return_counts=True)
    keep = counts[group] > 1
    rows = list(by_bucket(row[keep], marks[keep]))
    pieces = table.column("piece").to_numpy()
    return pa.table({"piece": pa.array([pieces[r] for r, _ in rows], pa.int64()),
                     "bucket": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                     "marks": pa.array([v[0] for _, v in rows], pa.binary())})


def _send_windows(window: int, buckets: int):
    def send(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        known, row = gathered(shared.column("marks").to_pylist(), np.uint32)
        known = (shared.column("bucket").to_numpy()[row].astype(np.uint64) << np.uint64(32)) | known if len(row) else known
        words = find_words(table.column("text"), _WORDS)
        at, bucket, mark = _anchors(words, window, buckets)
        found = np.isin((bucket.astype(np.uint64) << np.uint64(32)) | mark, known)
        near = np.zeros(len(words.hashes) + PERIOD, dtype=np.int32)
        near[at[found] + 1] = 1
        near = np.cumsum(near)
        hashes, whole = windows(words, window)
        begin = np.flatnonzero(whole)
        begin = begin[near[begin + PERIOD] > near[begin]]  # an anchor among the first PERIOD words
        ids = _ids(table)[text_numbers(words)[begin]]
        hashes = hashes[begin]
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        first = np.concatenate(([True], hashes[1:] != hashes[:-1]))[:len(hashes)]
        hashes, ids = hashes[first], ids[first]
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((ids, bucket))  # equal ids in a row compress well
        rows = list(by_bucket(bucket[order], hashes[order], ids[order]))
        return pa.table({"piece": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "bucket": pa.array([b for b, _ in rows], pa.int64()),
                         "hashes": pa.array([v[0] for _, v in rows], pa.binary()),
                         "ids": pa.array([v[1] for _, v in rows], pa.binary())})
    return send


def _earlier_windows(key: tuple, table: pa.Table) -> pa.Table:
    """Of one bucket, each piece's windows that start in an earlier document of another piece."""
    hashes, row = gathered(table.column("hashes").to_pylist(), np.uint64)
    ids, _ = gathered(table.column("ids").to_pylist(), np.int64)
    _, group = np.unique(hashes, return_inverse=True)
    least = np.full(int(group.max()) + 1 if len(group) else 0, _LAST)
    np.minimum.at(least, group, ids)
    keep = least[group] < ids
    rows = list(by_bucket(row[keep], hashes[keep]))
    pieces = table.column("piece").to_numpy()
    return pa.table({"piece": pa.array([pieces[r] for r, _ in rows], pa.int64()),
                     "hashes": pa.array([v[0] for _, v in rows], pa.binary())})


def _cut(window: int):
    def cut(key: tuple, table: pa.Table, earlier: pa.Table) -> pa.Table:
        words = find_words(table.column("text"), _WORDS)
        hashes, whole = windows(words, window)
        ids = _ids(table)[text_numbers(words)]
        begin = np.flatnonzero(whole)
        own, ids = hashes[begin], ids[begin]
        order = np.lexsort((ids, own))
        sorted_own, sorted_ids = own[order], ids[order]
        first = np.concatenate(([True], sorted_own[1:] != sorted_own[:-1]))[:len(own)]
        least = sorted_ids[first][np.cumsum(first) - 1]
        gone = np.zeros(len(hashes), dtype=bool)
        gone[begin[order[least < sorted_ids]]] = True
        elsewhere, _ = gathered(earlier.column("hashes").to_pylist(), np.uint64)
        gone[begin[np.isin(own, elsewhere)]] = True
        removed = covered(gone, window)
        text = text_numbers(words)
        return pa.table({"id": table.column("id"), "n_words": pa.array(words.counts, pa.int64()),
                         "n_removed": pa.array(np.bincount(text[removed], minlength=len(words.counts)), pa.int64()),
                         "kept_text": kept_texts(words, ~removed)})
    return cut


def remove_repeated_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         window: int = 13) -> DataFrame:
    """Every document with the words left after removing passages of earlier documents.

    Returns one row per input row: ``id_column``, ``n_words``, ``n_removed``
    and ``kept_text`` (kept words joined by one space).  Words are runs of
    anything but ASCII white space.  A null text has no words and gives an
    empty ``kept_text``; texts shorter than a window are kept whole.  Rows
    with the same id do not remove each other's text.  A row without an id
    comes after all others: it loses what any numbered document holds.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    size = text_bytes(documents, text_column)
    pieces, buckets = 1 + size // PIECE_BYTES, 1 + size // BUCKET_BYTES
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
        F.pmod(F.xxhash64(id_column, text_column), F.lit(pieces)).alias("piece"))
    texts = texts.groupBy("piece")
    marks = texts.applyInArrow(_send_anchors(window, buckets), "piece long, bucket long, marks binary")
    marks = stored(marks.groupBy("bucket").applyInArrow(
        _shared_anchors, "piece long, bucket long, marks binary"), "shared-anchors")
    found = texts.cogroup(marks.groupBy("piece")).applyInArrow(
        _send_windows(window, buckets), "piece long, bucket long, hashes binary, ids binary")
    earlier = stored(found.groupBy("bucket").applyInArrow(
        _earlier_windows, "piece long, hashes binary"), "earlier-windows")
    result = texts.cogroup(earlier.groupBy("piece")).applyInArrow(
        _cut(window), "id long, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("id", id_column)

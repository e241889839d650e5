"""Find benchmark passages in training documents.

Benchmark items and documents are reduced to *winnowed* fingerprints: hashes
of ``GRAM`` words, of which the smallest in every run of a window's grams is
kept.  Two texts that share a whole window share the window's smallest hash,
so looking up only kept fingerprints misses no shared window.  Around each hit,
full windows are compared.

The benchmark is a stated query set.  It is read in blocks of bounded size,
each broadcast to the tasks that scan the documents; a larger benchmark means
more blocks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored, text_bytes
from shopflow.llm.words import PUNCTUATION, Alphabet, Words, covered, find_words, runs, slices, text_numbers, utf8_buffer, windows

GRAM = 5
BLOCK_BYTES = 16_000_000
_WORDS = Alphabet.build(PUNCTUATION, fold_case=True)
_SPANS = "array<struct<start:int,end:int>>"


def fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the grams that are smallest in some window."""
    span = window - GRAM + 1
    grams, _ = windows(words, GRAM)
    _, whole = windows(words, window)
    begin = np.flatnonzero(whole)
    if not len(begin):
        return begin, grams[:0]
    least = np.min([grams[begin + k] for k in range(span)], axis=0)
    kept = np.zeros(len(grams), dtype=bool)
    for k in range(span):
        kept[begin[grams[begin + k] == least] + k] = True
    at = np.flatnonzero(kept)
    return at, grams[at]


class PassageIndex:
    """Windows of some benchmark items, the items of each window, and the fingerprints to look for."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int) -> None:
        words = find_words(pa.array(texts, pa.large_string()), _WORDS)
        item = text_numbers(words)
        self.window = window
        self.marks = np.unique(fingerprints(words, window)[1])
        self.ids = np.array([i or "" for i in ids], dtype=object)
        self.named = np.array([i is not None for i in ids], dtype=bool)
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted({min(window, int(c)) for c in words.counts if c}):
            hashes, whole = windows(words, size)
            if size < window:
                whole &= words.counts[item] == size
            pairs = np.unique(np.stack([hashes[whole], item[whole].astype(np.uint64)]), axis=1)
            self.tables[size] = pairs[0], pairs[1].astype(np.int64)

    def hits(self, words: Words, sizes: Collection[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are inside a benchmark window; numbers of the texts and items that share one.

        ``sizes`` limits the search to windows of so many words.
        """
        hit = np.zeros(len(words.hashes), dtype=bool)
        text, pairs = text_numbers(words), [np.empty((0, 2), np.int64)]
        for size, (known, item) in self.tables.items():
            if sizes is not None and size not in sizes:
                continue
            hashes, whole = windows(words, size)
            if size == self.window:
                at, marks = fingerprints(words, size)
                near = np.zeros(len(hashes), dtype=bool)
                for back in range(size - GRAM + 1):
                    near[np.maximum(at[np.isin(marks, self.marks)] - back, 0)] = True
                whole &= near
            begin = np.flatnonzero(whole)
            lo, hi = (np.searchsorted(known, hashes[begin], side) for side in ("left", "right"))
            found = np.zeros(len(hashes), dtype=bool)
            found[begin[hi > lo]] = True
            hit |= covered(found, size)
            pairs.append(np.stack([np.repeat(text[begin], hi - lo), item[runs(lo, hi - lo)]], axis=1))
        both = np.unique(np.concatenate(pairs), axis=0)
        return hit, both[:, 0], both[:, 1]


def _scan(index, go_on: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages: PassageIndex = index.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), _WORDS)
                hit, text, item = passages.hits(words)
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for row, known in enumerate(spans):  # of earlier blocks
                    for span in known:
                        hit[words.first[row] + span["start"]:words.first[row] + span["end"]] = True
                number = text_numbers(words)
                edge = np.concatenate(([True], number[1:] != number[:-1]))[:len(hit)]
                before = np.concatenate(([False], hit[:-1]))[:len(hit)]
                after = np.concatenate((hit[1:], [False]))[:len(hit)]
                last = np.concatenate((edge[1:], [True]))[:len(hit)]
                starts, ends = np.flatnonzero(hit & (edge | ~before)), np.flatnonzero(hit & (last | ~after))
                spans = [[] for _ in spans]
                for a, b in zip(starts.tolist(), ends.tolist()):
                    row = int(number[a])
                    spans[row].append({"start": a - int(words.first[row]), "end": b + 1 - int(words.first[row])})
                for row, which in zip(text.tolist(), item.tolist()):
                    if passages.named[which]:
                        items[row].append(passages.ids[which])
                text = part.column("text") if go_on else pa.nulls(part.num_rows, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), text, pa.array(words.counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array([sorted(set(i)) for i in items], pa.list_(pa.string()))],
                    ["id", "text", "n_words", "spans", "items"])
    return scan


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text", item_column: str = "item_id",
                            item_text_column: str = "text", window: int = 10) -> DataFrame:
    """What of each document stands in a benchmark item.

    Returns one row per input row: ``id_column``, ``n_words``, ``spans`` (runs
    of hit words as first word and word after the last, from 0) and ``items``
    (ids of the items found, as sorted strings).  A window is ``window``
    consecutive words of an item, or all words of a shorter item.  Words are
    runs of letters, digits and non-ASCII characters with A-Z in lower case.
    A null text has no words.  Items without an id count for spans but are not
    listed; repeated items are listed once.
    """
    spark = documents.sparkSession
    blocks = 1 + text_bytes(benchmark, item_text_column) // BLOCK_BYTES
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))
    result = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                              F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {_SPANS})").alias("spans"),
                              F.expr("cast(array() as array<string>)").alias("items"))
    kind = documents.schema[id_column].dataType.simpleString()
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(PassageIndex([r.id for r in rows], [r.text for r in rows], window))
        result = (stored(result, "passages") if block else result).mapInArrow(
            _scan(index, go_on=block + 1 < blocks), f"id {kind}, text string, n_words long, spans {_SPANS}, items array<string>")
    return result.select(F.col("id").alias(id_column), "n_words", "spans", "items")


def _without(texts: pa.Array, words: Words, hit: np.ndarray) -> list[bytes]:
    """The texts without their hit words and what stands between two of them."""
    text = text_numbers(words)
    joined = np.flatnonzero(hit[:-1] & hit[1:] & (text[:-1] == text[1:]))
    ends = words.ends.copy()
    ends[joined] = words.starts[joined + 1]
    steps = np.zeros(len(words.data) + 1, dtype=np.int32)
    np.add.at(steps, words.starts[hit], 1)
    np.subtract.at(steps, ends[hit], 1)
    stays, (_, at) = np.cumsum(steps[:-1]) == 0, utf8_buffer(texts)
    return [words.data[a:b][stays[a:b]].tobytes() for a, b in zip(at.tolist(), at[1:].tolist())]


def _clean(passages: PassageIndex, texts: pa.Array) -> tuple[np.ndarray, dict[int, str]]:
    """Which texts share no full window, and the new text of those that lose a short item."""
    keep, changed = np.ones(len(texts), dtype=bool), {}
    short, rows = passages.tables.keys() - {passages.window}, np.arange(len(texts))
    while len(rows):  # a cut can join the words around it to another item
        words = find_words(texts, _WORDS)
        keep[rows[passages.hits(words, {passages.window})[1]]] = False
        hit, text, _ = passages.hits(words, short)
        some = np.unique(text)
        left = _without(texts, words, hit) if len(some) else []
        texts, rows = pa.array([left[k].decode() for k in some], pa.large_string()), rows[some]
        changed.update(zip(rows.tolist(), texts.to_pylist()))
    return keep, changed


def _clean_rows(index, column: str):
    def clean_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for part in slices(batch, column):
                keep, changed = _clean(index.value, part.column(at))
                if changed:
                    texts = part.column(at).to_pylist()
                    for row, text in changed.items():
                        texts[row] = text
                    part = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
                yield part.filter(pa.array(keep))
    return clean_rows


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_text_column: str = "text", window: int = 10) -> DataFrame:
    """The rows, with all their columns, without any text of a benchmark item.

    A row that shares ``window`` consecutive words with an item is left out.
    Items shorter than that can be a few common words, which should not cost a
    whole document: they are cut out of ``text_column`` wherever they stand.
    """
    spark = documents.sparkSession
    blocks = 1 + text_bytes(benchmark, item_text_column) // BLOCK_BYTES
    items = benchmark.select(F.col(item_text_column).alias("text")).where("text is not null")
    indexes = []
    for block in range(blocks):
        texts = [r.text for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        indexes.append(spark.sparkContext.broadcast(PassageIndex([None] * len(texts), texts, window)))
    size = None
    while True:
        for index in indexes:
            documents = documents.mapInArrow(_clean_rows(index, text_column), documents.schema)
        if blocks == 1:
            return documents
        # What one block's items leave can join to an item of a block before.
        documents = stored(documents, "decontaminated")
        before, size = size, text_bytes(documents, text_column)
        if size == before:
            return documents

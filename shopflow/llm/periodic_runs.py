"""Find stretches of text that repeat with a fixed period, and collapse them to one copy.

A run is a stretch of words in which words ``period`` apart are equal, as long
as it can be.  Where such a stretch lies, words keep matching those ``period``
further on, for at least ``step`` words in a row.  So for each period only
every ``step``-th word is looked at; since steps grow with the period, all
periods of a text of n words take about n log n such looks.

How far a match goes on from two positions comes from a difference cover:
among any seven shifts there is one that brings both positions onto sampled
ones.  Only suffixes that start there are sorted, in blocks of seven words, and
the common blocks of two of them are a range minimum over the sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import WHITE_SPACE, Alphabet, Words, find_words, kept_texts, mix, runs, slices

PERIOD = 7
COVER = (0, 1, 3)  # every difference modulo 7 is one between two of these
SHIFTS = np.array([[next(t for t in range(PERIOD) if (a + t) % PERIOD in COVER and (b + t) % PERIOD in COVER)
                    for b in range(PERIOD)] for a in range(PERIOD)])
LOOKS = 1 << 21  # positions looked at together
RUNS = "array<struct<start:long,length:long,period:long>>"
_WORDS = Alphabet.build(WHITE_SPACE, fold_case=False)
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class CommonWords:
    """How many words match from any two positions of one text on."""

    def __init__(self, words: np.ndarray) -> None:
        self.words, n = words, len(words)
        at = np.concatenate([np.arange(d, n, PERIOD) for d in COVER])
        m = len(at)
        self.sample = np.zeros(n, dtype=np.int64)  # number of the sampled suffix at a position
        self.sample[at] = np.arange(m)
        blocks_left = (n - at + PERIOD - 1) // PERIOD
        whole = at + PERIOD <= n
        names = np.zeros(m, dtype=np.uint64)
        for k in range(PERIOD):
            names[whole] = mix(names[whole] ^ words[at[whole] + k], k + 1)
        rank = np.unique(names, return_inverse=True)[1] + 1
        rank[~whole] = m + 1 + np.arange(m - whole.sum())  # a text's last words match no whole block
        ranks = [rank]  # by the first 1, 2, 4, ... blocks
        while len(np.unique(ranks[-1])) < m:
            step = 1 << (len(ranks) - 1)
            following = np.zeros(m, dtype=np.int64)
            on = np.flatnonzero(blocks_left > step)
            following[on] = ranks[-1][on + step]
            ranks.append(np.unique(ranks[-1] * (2 * m + 2) + following, return_inverse=True)[1] + 1)
        order = np.argsort(ranks[-1])
        self.place = np.empty(m, dtype=np.int64)
        self.place[order] = np.arange(m)
        common = np.zeros(max(m - 1, 0), dtype=np.int32)
        a, b = order[:-1], order[1:]
        for level in range(len(ranks) - 1, -1, -1):
            on = np.flatnonzero((common < blocks_left[a]) & (common < blocks_left[b]))
            same = on[ranks[level][a[on] + common[on]] == ranks[level][b[on] + common[on]]]
            common[same] += 1 << level
        self.least = [common]  # over 1, 2, 4, ... neighbours in sorted order
        while 2 << (len(self.least) - 1) <= len(common):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.concatenate((np.minimum(last[:-half], last[half:]), last[-half:])))
        self.least = np.stack(self.least)

    def _one_by_one(self, i: np.ndarray, j: np.ndarray, most) -> np.ndarray:
        length = np.zeros(len(i), dtype=np.int64)
        going, last = np.ones(len(i), dtype=bool), len(self.words) - 1
        for k in range(PERIOD):
            going &= (k < most) & (j + k <= last)
            going &= self.words[np.minimum(i + k, last)] == self.words[np.minimum(j + k, last)]
            length += going
        return length

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = self.place[self.sample[i]], self.place[self.sample[j]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level)])

    def matching(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For positions ``i`` before ``j``: compare up to a shared shift, then whole blocks, then what is left."""
        shift = SHIFTS[i % PERIOD, j % PERIOD]
        length = self._one_by_one(i, j, shift)
        on = np.flatnonzero((length == shift) & (j + shift < len(self.words)))
        a, b = i[on] + shift[on], j[on] + shift[on]
        blocks = PERIOD * self._blocks(a, b).astype(np.int64)
        length[on] += blocks + self._one_by_one(a + blocks, b + blocks, PERIOD)
        return length


def _candidates(words: Words, least: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, position and period where a run may pass: some words on either side already match."""
    counts = words.counts
    periods = np.where(counts >= least, counts // times, 0)
    text = np.repeat(np.arange(len(counts)), periods)
    period = runs(np.ones(len(counts), dtype=np.int64), periods)
    step = np.maximum(least - period, (times - 1) * period)
    looks = -(-(counts[text] - period) // step)
    group = (np.cumsum(looks) - looks) // LOOKS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(text)]
    w, last = words.hashes, len(words.hashes) - 1
    for lo, hi in zip(cuts, cuts[1:]):
        row = np.repeat(np.arange(lo, hi), looks[lo:hi])
        i = words.first[text[row]] + runs(np.zeros(hi - lo, dtype=np.int64), looks[lo:hi]) * step[row]
        found = np.flatnonzero(w[i] == w[i + period[row]])
        row, i = row[found], i[found]
        begin, end, q = words.first[text[row]], words.first[text[row] + 1], period[row]
        ahead, behind = np.ones(len(i), dtype=np.int64), np.zeros(len(i), dtype=np.int64)
        on, back = np.ones(len(i), dtype=bool), np.ones(len(i), dtype=bool)
        for k in range(1, PERIOD + 1):
            on &= (i + q + k < end) & (w[np.minimum(i + k, last)] == w[np.minimum(i + q + k, last)])
            back &= (i - k >= begin) & (w[np.maximum(i - k, 0)] == w[np.maximum(i + q - k, 0)])
            ahead, behind = ahead + on, behind + back
        keep = on | back | (ahead + behind >= step[row])
        yield text[row][keep], (i - begin)[keep], q[keep]


def text_runs(words: Words, least: int, times: int) -> dict[int, np.ndarray]:
    """For each text with runs: rows of start, length and period, by start, then period."""
    text, at, period = (np.concatenate(x) for x in zip(*_candidates(words, least, times)))
    order = np.argsort(text, kind="stable")
    found, cuts = np.unique(text[order], return_index=True)
    result = {}
    for one, mine in zip(found.tolist(), np.split(order, cuts[1:])):
        own = words.hashes[words.first[one]:words.first[one + 1]]
        i, q = at[mine], period[mine]
        start = i - CommonWords(own[::-1]).matching(len(own) - i - q, len(own) - i)
        end = i + q + CommonWords(own).matching(i, i + q)
        long = end - start >= np.maximum(least, times * q)
        table = np.stack((start, end - start, q), axis=1)[long]
        table = table[np.lexsort((table[:, 2], table[:, 1], table[:, 0]))]
        # The same stretch also repeats with multiples of its period; the smallest comes first.
        first = np.ones(len(table), dtype=bool)
        first[1:] = (table[1:, :2] != table[:-1, :2]).any(axis=1)
        table = table[first]
        if len(table):
            result[one] = table[np.lexsort((table[:, 2], table[:, 0]))]
    return result


def _find(least: int, times: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), _WORDS)
                found = text_runs(words, least, times)
                edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                for one, table in found.items():
                    np.add.at(edges, words.first[one] + table[:, 0] + table[:, 2], 1)
                    np.subtract.at(edges, words.first[one] + table[:, 0] + table[:, 1], 1)
                none = np.empty((0, 3), dtype=np.int64)
                tables = [found.get(k, none) for k in range(part.num_rows)]
                rows = np.concatenate([none, *tables])
                offsets = np.concatenate(([0], np.cumsum([len(t) for t in tables])))
                values = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "n_words": pa.array(words.counts, pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values).cast(_RUN_TYPE),
                    "collapsed_text": kept_texts(words, np.cumsum(edges[:-1]) == 0)})
    return find


def find_periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       least: int = 24, times: int = 3) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    A run holds at least ``least`` words and ``times`` periods, and cannot be
    extended on either side; its period is the smallest one.  Returns a row per
    input row: ``id_column``, ``n_words``, ``runs`` (start word from 0, length
    and period in words, by start, then period) and ``collapsed_text`` (the
    kept words joined by one space).  Words are runs of anything but ASCII white
    space.  Null and empty texts have no words, no runs and an empty
    ``collapsed_text``.  Rows are handled one by one, so repeated rows and
    missing ids change nothing.
    """
    if times < 2 or least < 2:
        raise ValueError("a run repeats: it needs two periods and two words at least")
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(_find(least, times), f"id {kind}, n_words long, runs {RUNS}, collapsed_text string")
    return found.withColumnRenamed("id", id_column)

"""Pack tokenized documents into training sequences with as little waste as possible.

Only how many pieces have which length matters for a packing, and there are
at most ``capacity`` lengths.  So the corpus is tokenized once, the driver gets
one count per length, decides which lengths share a sequence, and every piece
looks up its place by its length and its number among equals.

Sequences are chosen by *bin completion*: take the largest piece left, list the
fillings of the space beside it that no other filling dominates, and branch on
them, least waste first.  A filling is repeated as often as the counts allow.
Branches whose waste cannot beat the best packing known are cut; that packing
starts as the best-fit one.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.llm.tokens import token_cache
from shopflow.llm.words import slices
from shopflow.session import new_run_dir

Filling = tuple[int, ...]
Plan = list[tuple[Filling, int]]  # lengths that share a sequence, and how many such sequences
FILLINGS = 12  # fillings tried for one largest piece
STEPS = 400  # search steps for one filling list
SLICE = 500_000  # bytes of text encoded at once
BRANCHES = 1500  # fillings placed after the first whole packing before the best one is taken


def best_fit(counts: Counter, capacity: int) -> Plan:
    """Largest pieces first, each into the fullest sequence that takes it, equal sequences at once."""
    open_bins: dict[int, Counter] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = min((s for s in open_bins if s >= length), default=capacity)
            filling, n = next(iter(open_bins[space].items())) if space in open_bins else ((), left)
            each = min(space // length, left)
            n = min(n, left // each)
            if space in open_bins:
                open_bins[space][filling] -= n
                if not open_bins[space][filling]:
                    del open_bins[space][filling]
                if not open_bins[space]:
                    del open_bins[space]
            open_bins.setdefault(space - each * length, Counter())[filling + (length,) * each] += n
            left -= n * each
    return [(filling, n) for bins in open_bins.values() for filling, n in bins.items()]


def dominates(a: Filling, b: Filling) -> bool:
    """Whether the pieces of ``b`` fit into spaces as large as the pieces of ``a``."""
    def fits(spaces: list[int], pieces: Filling) -> bool:
        if not pieces:
            return True
        return any(fits(spaces[:i] + [s - pieces[0]] + spaces[i + 1:], pieces[1:])
                   for i, s in enumerate(spaces) if s >= pieces[0] and s not in spaces[:i])
    return sum(a) >= sum(b) and fits(list(a), b)


def fillings(counts: Counter, lengths: list[int], space: int) -> list[Filling]:
    """Undominated ways to fill ``space``, least waste first; ``lengths`` has what is left, largest first."""
    found: list[Filling] = []
    steps = 0

    def search(at: int, room: int, chosen: Filling) -> bool:
        """Go on with lengths from ``at`` on; true once a filling leaves no room."""
        nonlocal steps
        fits = False
        while at < len(lengths):
            length = lengths[at]
            if length <= room and chosen.count(length) < counts[length]:
                fits = True
                steps += 1
                if search(at, room - length, (*chosen, length)):
                    return True
                if steps > STEPS:
                    return False
            at += 1
            if at < len(lengths) and lengths[at] > room:
                at = _first_at_most(lengths, room, at)
        if not fits:
            found.append(chosen)
        return not fits and room == 0

    search(_first_at_most(lengths, space, 0), space, ())
    best: list[Filling] = []
    for filling in sorted(set(found), key=lambda f: (-sum(f), len(f))):
        if not any(dominates(other, filling) for other in best):
            best.append(filling)
        if len(best) == FILLINGS:
            break
    return best or [()]


def _first_at_most(lengths: list[int], most: int, lo: int) -> int:
    hi = len(lengths)
    while lo < hi:
        mid = (lo + hi) // 2
        lo, hi = (mid + 1, hi) if lengths[mid] > most else (lo, mid)
    return lo


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Which lengths share a sequence, in as few sequences as the search finds."""
    counts = Counter({k: n for k, n in counts.items() if n})
    total = sum(k * n for k, n in counts.items())
    large = sum(n for k, n in counts.items() if 2 * k > capacity)
    least = max(-(-total // capacity), large)
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    placed: Plan = []
    # One level per placed filling: fillings still to try, then what to undo.
    levels: list[list[Filling]] = []
    used, left, branches, whole = 0, total, 0, False

    def options() -> list[Filling]:
        lengths = sorted((k for k, n in counts.items() if n), reverse=True)
        first = lengths[0]
        counts[first] -= 1
        rest = [(first, *f) for f in fillings(counts, lengths, capacity - first)]
        counts[first] += 1
        return rest[::-1]

    while fewest > least and branches < BRANCHES:
        if len(levels) == len(placed):
            if not left:
                whole = True
                if used < fewest:
                    best, fewest = list(placed), used
                levels.append([])
            elif whole and used - (-left // capacity) >= fewest:  # more waste than the best packing has
                levels.append([])
            else:
                levels.append(options())
        if levels[-1]:
            filling = levels[-1].pop()
            need = Counter(filling)
            times = min(counts[k] // n for k, n in need.items())
            for k, n in need.items():
                counts[k] -= n * times
            placed.append((filling, times))
            used, left, branches = used + times, left - times * sum(filling), branches + whole
        else:
            levels.pop()
            if not placed:
                break
            filling, times = placed.pop()
            for k in filling:
                counts[k] += times
            used, left = used - times, left + times * sum(filling)
    return best


class Places:
    """Sequence and offset of the n-th piece of each length."""

    def __init__(self, plan: Plan) -> None:
        rows, taken, sequence = [], Counter(), 0
        for filling, times in plan:
            offset = 0
            for length, each in Counter(filling).items():
                rows.append((length, taken[length], sequence, each, offset))
                taken[length] += each * times
                offset += each * length
            sequence += times
        rows.sort()
        self.length, self.first, self.sequence, self.each, self.offset = np.array(rows, dtype=np.int64).reshape(-1, 5).T
        self.begin = np.searchsorted(self.length, np.arange(self.length.max(initial=0) + 2))

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.empty(len(length), dtype=np.int64)
        for one in np.unique(length):
            lo, hi = self.begin[one], self.begin[one + 1]
            at = length == one
            row[at] = lo + np.searchsorted(self.first[lo:hi], number[at], "right") - 1
        turn = number - self.first[row]
        return self.sequence[row] + turn // self.each[row], self.offset[row] + turn % self.each[row] * length


def _pieces(tokenizer: str, capacity: int, end_id: int, with_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache, task = token_cache(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)  # pieces of each length in this task so far
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                ids, sizes = cache.encode(part.column("text"))
                ends = np.cumsum(sizes)
                ids, sizes = np.insert(ids, ends, end_id).astype("<u4"), sizes + 1
                begins = np.cumsum(sizes) - sizes
                n = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                order = np.argsort(length, kind="stable")
                equal = length[order]
                number = np.empty(len(row), dtype=np.int64)
                number[order] = np.arange(len(row)) - np.searchsorted(equal, equal) + seen[equal]
                seen += np.bincount(length, minlength=capacity + 1)
                raw, at = memoryview(ids).cast("B"), ((begins[row] + start) * 4).tolist()
                bodies = [raw[a:a + 4 * m] for a, m in zip(at, length.tolist())]
                columns = {"id": part.column("id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                           "start": pa.array(start), "length": pa.array(length),
                           "ids_crc32": pa.array([zlib.crc32(b) for b in bodies], pa.int64()),
                           "task": pa.array(np.full(len(row), task)), "number": pa.array(number)}
                if with_ids:
                    columns["ids"] = pa.array([b.tobytes() for b in bodies], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
    return pieces


def _place(places, offsets: str, capacity: int):
    """Sequence and offset of pieces by task, length and number; a task reads the few offsets it needs."""
    @F.pandas_udf("sequence_id long, offset long")
    def place(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(offsets)
        before: dict[int, np.ndarray] = {}

        def of_task(task: int) -> np.ndarray:
            """How many pieces of each length earlier tasks have."""
            if task not in before:
                found = parquet.read_table(f"{base}/task={task}", columns=["length", "before"], filesystem=system, partitioning=None)
                before[task] = np.zeros(capacity + 1, dtype=np.int64)
                before[task][found["length"].to_numpy()] = found["before"].to_numpy()
            return before[task]

        for columns in parts:
            tasks, length, number = (c.to_numpy() for c in columns)
            for task in np.unique(tasks).tolist():
                number = np.where(tasks == task, number + of_task(task)[length], number)
            sequence, offset = places.value.find(length, number)
            yield pd.DataFrame({"sequence_id": sequence, "offset": offset})
    return place


def pack_documents(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Place every document's token ids in sequences of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file that every worker can open.
    A document is its text's ids and then ``end_id``; one longer than
    ``capacity`` is cut into full pieces and a rest.  Returns a row per piece:
    ``id_column``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``sequence_id``, ``offset`` and, on request,
    ``ids`` (those bytes).  Null and empty texts are one ``end_id``.  Repeated
    rows are packed as often as they occur.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long, task long, number long"
    pieces = stored(texts.mapInArrow(_pieces(tokenizer, capacity, end_id, with_ids),
                                     columns + ", ids binary" * with_ids), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    by_length = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = documents.sparkSession.sparkContext.broadcast(Places(plan_sequences(by_length, capacity)))
    # The token ids stay where they are: neither a shuffle nor Python sees them again.
    offsets = new_run_dir(documents.sparkSession, "piece-offsets")
    counts.select("task", "length", "before").repartition("task").write.partitionBy("task").parquet(offsets)
    place = _place(places, offsets, capacity)
    keep = [F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return pieces.withColumn("_place", place("task", "length", "number")).select(*keep, "_place.*")

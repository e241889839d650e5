"""Repair damaged conversations with the cheapest edits that make their turns alternate.

A conversation is right if its roles are an optional system turn and then user
and assistant in turn, or if it is empty.  The cheapest edits follow from the
least cost of each state (nothing yet, after a system, user or assistant turn)
to the end, worked out from the last turn back, as in the Viterbi algorithm.

A long conversation is cut into chunks that are worked out at once.  Each starts
from a guessed vector of costs at its end.  In fix-up passes, chunks run again
from the vectors that others arrived at, until no new ones appear; a run stops
where its vector differs from an earlier run's only by a constant, since from
there on both choose the same edits.  Few such vectors exist, so the number of
passes does not grow with a conversation.  Then the true vectors are stitched
together, every chunk is traced from each state it may begin in, and the traces
are linked from the first chunk on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopflow.llm.storage import stored
from shopflow.llm.words import WHITE_SPACE

# A turn as one character: 4 * role + fault, in hexadecimal.
ROLES = ("other", "s", "u", "a")  # a state is the last role kept; "other" stands for none yet
FAULTS = ("none", "truncated", "duplicate", "blank")
NAMES = {2: "user", 3: "assistant"}
RIGHT_PAIRS = ((1, 2), (2, 3), (3, 2))
DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5  # costs; keeping a turn is free, unless it is truncated
FOLLOWING = (2, 2, 3, 2)  # the role to insert or rename to, by state
NEVER = 1 << 20
FINISHED = (0, NEVER, NEVER, 0)

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(2):
        costs = [min(c, INSERT + costs[FOLLOWING[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def _keeps(state: int, role: int) -> bool:
    return role == FOLLOWING[state] or (role == 1 and state == 0)


def _options(after: Costs, symbol: str, state: int) -> dict[str, tuple[int, int, int]]:
    """What can be done with a turn: cost to the end, own cost, next state."""
    role, fault = divmod(int(symbol, 16), 4)
    options = {"D": (DELETE, state)}
    if fault < 2:
        if _keeps(state, role):
            options["K"] = (fault * TRUNCATED, role)
        options["R"] = (fault * TRUNCATED + RENAME, FOLLOWING[state])
    return {k: (cost + after[then], cost, then) for k, (cost, then) in options.items()}


@lru_cache(maxsize=None)
def _before(after: Costs, symbol: str) -> Costs:
    """Costs to the end before a turn, from those after it."""
    return _with_inserts([min(total for total, _, _ in _options(after, symbol, s).values()) for s in range(4)])


@lru_cache(maxsize=None)
def _scaled(costs: Costs) -> Costs:
    """Vectors that differ by a constant become the same."""
    return tuple(c - min(costs) for c in costs)


LAST = _with_inserts(list(FINISHED))


@lru_cache(maxsize=None)
def _move(after: Costs, symbol: str, state: int) -> tuple[str, int, int]:
    """The cheapest edits up to and with a turn, least in ASCII order; their cost; the next state."""
    here, edits, cost = _before(after, symbol), "", 0
    while True:
        options = _options(after, symbol, state)
        options["I"] = (INSERT + here[FOLLOWING[state]], INSERT, FOLLOWING[state])
        edit = min(k for k, (total, _, _) in options.items() if total == here[state])
        edits, cost, state = edits + edit, cost + options[edit][1], options[edit][2]
        if edit != "I":
            return edits, cost, state


def _vectors(symbols: str, end: Costs, earlier: list[Costs] | None = None) -> list[Costs]:
    """Costs before each turn and at the end; as soon as they meet an earlier run, the rest is taken from it."""
    found = [end]
    for i in range(len(symbols) - 1, -1, -1):
        found.append(_scaled(_before(found[-1], symbols[i])))
        if earlier and found[-1] == earlier[i]:
            return earlier[:i] + found[::-1]
    return found[::-1]


def _trace(symbols: str, vectors: list[Costs], state: int, last: bool) -> tuple[str, int, int]:
    """Edits, their cost and the state they lead to."""
    edits, total = [], 0
    for symbol, after in zip(symbols, vectors[1:]):
        edit, cost, state = _move(after, symbol, state)
        edits.append(edit)
        total += cost
    while last and state in (1, 2):
        edits.append("I")
        total, state = total + INSERT, FOLLOWING[state]
    return "".join(edits), total, state


def _pack(costs: Costs) -> int:
    return sum(c << 8 * k for k, c in enumerate(costs))


def _unpack(code: int) -> Costs:
    return tuple(code >> 8 * k & 255 for k in range(4))


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run chunks from the cost vectors they have not started from yet."""
    for batch in batches:
        runs = []
        for symbols, tried, wanted in zip(*(batch.column(c).to_pylist() for c in ("symbols", "runs", "wanted"))):
            known = _vectors(symbols, _unpack(tried[0]["end"])) if tried and wanted else None
            for end in wanted:
                found = _vectors(symbols, _unpack(end), known)
                known = known or found
                tried = [*tried, {"end": end, "start": _pack(found[0])}]
            runs.append(tried)
        yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("id", "chunk", "symbols")},
                                          "runs": pa.array(runs, pa.list_(pa.struct([("end", pa.int64()), ("start", pa.int64())])))})


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows one by one, and whether each is the first of its conversation."""
    before = None
    for batch in batches:
        for row in batch.to_pylist():
            yield row["id"] != before, row
            before = row["id"]


def _rows(rows: Iterable[dict], schema: pa.Schema, most: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _true_ends(kind: pa.DataType):
    """From the last chunk of each conversation back: the costs at each chunk's end."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def walk():
            end = _pack(LAST)
            for first, row in _groups(batches):
                end = _pack(LAST) if first else end
                yield {"id": row["id"], "chunk": row["chunk"], "end": end}
                end = next(r["start"] for r in row["runs"] if r["end"] == end)
        return _rows(walk(), pa.schema([("id", kind), ("chunk", pa.int64()), ("end", pa.int64())]))
    return link


_PATH = pa.struct([("audit", pa.string()), ("cost", pa.int64()), ("state", pa.int32())])
_COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, its faults and the edits from every state it may begin in."""
    for batch in batches:
        paths, counts = [], {c: [] for c in _COUNTS}
        for symbols, end, previous, last in zip(*(batch.column(c).to_pylist() for c in ("symbols", "end", "previous", "last"))):
            vectors = _vectors(symbols, _unpack(end))
            paths.append([dict(zip(("audit", "cost", "state"), _trace(symbols, vectors, s, last)))
                          for s in range(4 if previous else 1)])
            codes = [divmod(int(c, 16), 4) for c in (previous or "") + symbols]
            own = [FAULTS[fault] for _, fault in codes[len(previous or ""):]]
            for name in _COUNTS[:3]:
                counts[name].append(own.count(name))
            counts["illegal"].append(sum((a, b) not in RIGHT_PAIRS for (a, _), (b, _) in zip(codes, codes[1:])))
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "chunk": batch.column("chunk"),
                                          "paths": pa.array(paths, pa.list_(_PATH)),
                                          **{c: pa.array(n, pa.int64()) for c, n in counts.items()}})


def _link_traces(kind: pa.DataType):
    """From the first chunk on: the edits from the state that the chunk before led to."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def walk():
            state = 0
            for first, row in _groups(batches):
                state = 0 if first else state
                path = row["paths"][state]
                yield {**row, "begins": state, "audit": path["audit"], "cost": path["cost"]}
                state = path["state"]
        return _rows(walk(), pa.schema([("id", kind), ("chunk", pa.int64()), ("begins", pa.int32()), ("audit", pa.string()),
                                        ("cost", pa.int64()), *((c, pa.int64()) for c in _COUNTS)]))
    return link


class _Edited:
    """Applies a chunk's edits to its turns, one by one."""

    def __init__(self, row: dict, place: int) -> None:
        self.id, self.edits, self.state, self.place, self.at = row["id"], row["audit"], row["begins"], place, 0

    def _turn(self, role: str, text: str) -> dict:
        self.place += 1
        return {"id": self.id, "place": self.place, "role": role, "text": text}

    def inserted(self) -> Iterator[dict]:
        while self.edits.startswith("I", self.at):
            self.at, self.state = self.at + 1, FOLLOWING[self.state]
            yield self._turn(NAMES[self.state], "")

    def turn(self, role: str, text: str) -> Iterator[dict]:
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit != "D":
            self.state = FOLLOWING[self.state] if edit == "R" else ROLES.index(role[0])
            yield self._turn(NAMES[self.state] if edit == "R" else role, text)


def _apply(kind: pa.DataType):
    """Turns after their edits.  A chunk's edits come before its turns."""
    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunk = None
        for first, row in _groups(batches):
            if row["audit"] is None:
                yield from chunk.turn(row["role"], row["text"])
            else:
                if chunk:
                    yield from chunk.inserted()
                chunk = _Edited(row, 0 if first else chunk.place)
        if chunk:
            yield from chunk.inserted()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows(changed(batches), pa.schema([("id", kind), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]))
    return apply


class Repair(NamedTuple):
    reports: DataFrame  # one row per conversation
    turns: DataFrame    # what is left, with inserted turns


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text", chunk_bits: int = 12) -> Repair:
    """Find the faults of every conversation and the cheapest edits that repair it.

    Turns are taken by number, missing numbers first; equal numbers by a
    checksum of role and text.  Null roles and texts count as empty, rows
    without a conversation id are left out.  The first letter of a role
    counts: s, u or a.  A turn's first fault counts: ``blank`` (nothing but
    white space), ``duplicate`` (role and text seen before in the conversation)
    or ``truncated`` (does not end in ``.``, ``!`` or ``?``).

    ``reports`` holds ``id_column``, ``gaps`` (turn numbers missing between the
    least and the largest), the numbers of faults, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``, the edits in
    order: D (delete, 2; a must for blank and duplicate turns), I (insert an
    empty turn, 5), K (keep) and R (change the role to user or assistant, 1).
    A truncated turn that stays costs 5 more.  Among equally cheap edits the
    least in ASCII order are taken.  ``turns`` holds ``id_column``, ``place``
    (from 1), ``role`` and ``text`` of the repaired conversations; rows of one
    conversation are together and in order, and pass through one task a row at a
    time.  Chunks span 2 ** ``chunk_bits`` rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    kind = turns.schema[id_column].dataType
    name, arrow = kind.simpleString(), to_arrow_type(kind)
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text"),
        F.md5(F.concat_ws("\0", F.col(id_column).cast("string"), role, text)).alias("digest"),
        F.monotonically_increasing_id().alias("row"))
    order = ["id", "turn", "digest", "row"]
    # The id of a row after sorting is its place among all rows.
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn(
        "number", F.monotonically_increasing_id()), "ordered-turns")

    space = WHITE_SPACE.decode()
    last = F.substring(F.rtrim("text", F.lit(space)), -1, 1).alias("last")
    copies = rows.groupBy("digest").agg(F.min("number").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    letter = F.substring("role", 1, 1)
    role_code = F.when(letter == "s", 1).when(letter == "u", 2).when(letter == "a", 3).otherwise(0)
    marked = rows.select("id", "number", "digest", last, role_code.alias("role")).join(copies, "digest", "left")
    fault = (F.when(F.col("last") == "", 3).when(F.col("number") > F.col("first"), 2)
             .when(~F.col("last").isin(".", "!", "?"), 1).otherwise(0))
    marked = marked.select("id", "number", F.lower(F.hex(4 * F.col("role") + fault)).alias("symbol"))
    chunk = F.shiftright("number", chunk_bits).alias("chunk")
    chunks = marked.groupBy("id", chunk).agg(F.sort_array(F.collect_list(F.struct("number", "symbol"))).alias("turns"))
    in_order = Window.partitionBy("id").orderBy("chunk")
    chunks = chunks.select("id", "chunk", F.array_join("turns.symbol", "").alias("symbols"))
    chunks = stored(chunks.withColumn("previous", F.lag(F.substring("symbols", -1, 1)).over(in_order)).withColumn(
        "last", F.lead("chunk").over(in_order).isNull()), "conversation-chunks")

    ends = _ends(chunks.where(F.col("previous").isNotNull() | ~F.col("last")), name, arrow)
    known = chunks.join(ends, ["id", "chunk"], "left").fillna(_pack(LAST), ["end"])
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    traces = known.mapInArrow(_traces, f"id {name}, chunk long, paths array<struct<audit:string,cost:long,state:int>>, {counts}")
    edits = stored(traces.repartition("id").sortWithinPartitions("id", "chunk").mapInArrow(
        _link_traces(arrow), f"id {name}, chunk long, begins int, audit string, cost long, {counts}"), "conversation-edits")

    numbers = rows.where("turn is not null").groupBy("id", "turn").agg(F.lit(1).alias("one")).groupBy("id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.sum("one")).cast("long").alias("gaps"))
    reports = edits.groupBy("id").agg(*[F.sum(c).alias(c) for c in (*_COUNTS, "cost")], F.array_join(
        F.sort_array(F.collect_list(F.struct("chunk", "audit")))["audit"], "").alias("audit"))
    reports = reports.join(numbers, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("gaps", F.lit(0)).alias("gaps"), *_COUNTS, "cost", "audit")

    plain = rows.select("id", "number", "role", "text")
    both = plain.unionByName(edits.select("id", F.shiftleft("chunk", chunk_bits).alias("number"), "audit", "begins"), True)
    both = both.repartition("id").sortWithinPartitions("id", "number", F.col("audit").isNull())
    repaired = both.mapInArrow(_apply(arrow), f"id {name}, place long, role string, text string")
    return Repair(reports, repaired.withColumnRenamed("id", id_column))


def _ends(chunks: DataFrame, name: str, arrow: pa.DataType) -> DataFrame:
    """The costs at the end of every chunk of conversations with several."""
    columns = f"id {name}, chunk long, symbols string, runs array<struct<end:long,start:long>>"
    none = F.array().cast("array<struct<end:long,start:long>>")
    todo = chunks.select("id", "chunk", "symbols", none.alias("runs"), F.array(F.lit(_pack(LAST))).alias("wanted"))
    while True:
        runs = stored(todo.mapInArrow(_run, columns), "chunk-runs")
        reached = runs.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_set("runs.start"))).alias("reached"))
        todo = runs.join(reached, "id").select(*runs.columns, F.array_except("reached", "runs.end").alias("wanted"))
        if todo.where(F.size("wanted") > 0).isEmpty():
            break
    back = runs.repartition("id").sortWithinPartitions("id", F.desc("chunk"))
    return back.mapInArrow(_true_ends(arrow), f"id {name}, chunk long, end long")

"""One timeline of feed rows, catalog changes and purchases, each acting on what the others left.

A product's requests depend on each other one by one: a sale moves the version
on, so that an edit expecting the older one conflicts.  Still no product is
bound to one task.  Its timeline is cut into chunks, and all chunks are replayed
at once, each from a guess of the product's state at its start.  A replay also
says what a chunk does from other states:

* As long as every request still finds enough stock, or still does not, more or
  less stock only shifts the result.
* The version matters only to edits.  Each can match for one starting version,
  and the state after an edit that changes something is known in full, so a
  chunk has one result for each of these versions and one for all others.

Going over the results in order tells each chunk's true start.  Chunks whose
results do not cover it are replayed from the state they now seem to start
from, until none is left.  Each pass settles at least the first open chunk of a
product, and most settle in the first passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.ids import next_id
from shopflow.operators import checkout as co
from shopflow.operators.catalog_changes import judge_requests
from shopflow.operators.imports import product_imported_events
from shopflow.operators.sequence import running_max
from shopflow.operators.validation import feed_validate, purchase_validate
from shopflow.sources.tables import PRODUCT_COLUMNS

SOURCES = ("feed_rows", "product_changes", "purchases")
VALUE_COLUMNS = ["name", "description", "category", "price", "stock", "weight_kg"]
STATE, FEED, CREATE, EDIT, DELETE, PURCHASE = -1, 0, 1, 2, 3, 4  # kinds of rows in a timeline
UNKNOWN, LIVE, DELETED = 0, 1, 2
APPROVED = 1
CENT_LIMIT = co.AMOUNT_LIMIT * 100
DECIDED = ("sku string, number long, source int, seq long, ts long, outcome string, version_after int, sets boolean,"
           " price long, stock long")
ENDLESS = 1 << 62


class Product:
    """A product as the requests before left it."""

    def __init__(self, life: int, version: int, values: tuple[int, int], price: int, stock: int) -> None:
        self.life, self.version, self.values, self.price, self.stock = life, version, values, price, stock

    def _set(self, version: int, values: tuple[int, int], price: int, stock: int) -> None:
        self.life, self.version, self.values, self.price, self.stock = LIVE, version, values, price, stock

    def serve(self, kind: int, values: tuple[int, int], price: int, stock: int, version: int,
              flag: int) -> tuple[str, bool, bool]:
        """Outcome of a request, whether it moved the version on, and whether it set the values.

        For purchases ``stock`` is the quantity, and ``flag`` tells whether the payment was approved.
        """
        if kind == FEED:
            if self.life == DELETED:
                return "REJECTED", False, False
            self._set(self.version + 1 if self.life else 0, values, price, stock)
            return "IMPORTED", True, True
        if kind == CREATE:
            if self.life:
                return "DUPLICATE_SKU", False, False
            self._set(0, values, price, stock)
            return "CREATED", True, True
        if self.life != LIVE:
            return "PRODUCT_NOT_FOUND" if kind == PURCHASE else "NOT_FOUND", False, False
        if kind == DELETE:
            self.life, self.version = DELETED, self.version + 1
            return "DELETED", True, False
        if kind == EDIT:
            if version != self.version:
                return "CONFLICT", False, False
            if values == self.values and stock == self.stock:
                return "EDITED", False, False
            self._set(self.version + 1, values, price, stock)
            return "EDITED", True, True
        if flag == APPROVED and stock <= self.stock and self.price * stock < CENT_LIMIT:
            self.stock, self.version = self.stock - stock, self.version + 1
            return "ALLOCATED", True, False
        return "INSUFFICIENT_STOCK" if stock > self.stock else "NOT_CHARGED", False, False

    def state(self) -> list[int]:
        return [self.life, self.version, *self.values, self.price, self.stock]


def product_from(state: list[int]) -> Product:
    return Product(state[0], state[1], (state[2], state[3]), state[4], state[5])


Request = tuple[int, tuple[int, int], int, int, int, int]  # what ``Product.serve`` takes


def _end_after(requests: list[Request], i: int, known: dict[int, list[int]]) -> list[int]:
    """The state at the chunk's end if edit ``i`` matches and changes something; ``known`` has those found before."""
    if i not in known:
        _, values, price, stock, version, _ = requests[i]
        product, passed = Product(LIVE, version + 1, values, price, stock), [i]
        for j in range(i + 1, len(requests)):
            if product.serve(*requests[j])[2] and requests[j][0] == EDIT:
                if j in known:
                    break
                passed.append(j)
        end = known[j] if i + 1 < len(requests) and j in known else product.state()
        known.update(dict.fromkeys(passed, end))
    return known[i]


def chunk_results(start: list[int], requests: list[Request]) -> list[int]:
    """What a chunk does: ``start`` and the exact state after it, then results for other starts.

    A result is a row of 15 numbers: the starting version it holds for (-1: any
    without a row of its own), the least and the first too large difference in
    stock, whether the price must be the same, whether the values were set
    anew, the start values and stock for which the edit would change nothing, and the
    state at the end (for -1 its version counts from the start).
    """
    exact = product_from(start)
    for request in requests:
        exact.serve(*request)
    results = [*start, *exact.state()]
    if start[0] != LIVE:
        return results
    now = Product(LIVE, 0, (start[2], start[3]), start[4], start[5])  # the version counts changes
    least, below, priced, own, seen, known = -ENDLESS, ENDLESS, False, False, set(), {}
    for i, (kind, values, price, stock, version, flag) in enumerate(requests):
        if kind == EDIT and now.life == LIVE:
            needed = version - now.version
            same = own and values == now.values and stock == now.stock
            if needed >= 0 and needed not in seen and not same:
                seen.add(needed)
                results += [needed, least, below, priced, own, *values, price, stock + start[5] - now.stock,
                            *_end_after(requests, i, known)]
            continue
        if kind == PURCHASE and flag == APPROVED and now.life == LIVE and not own:
            priced = True
            if now.price * stock < CENT_LIMIT:
                if stock <= now.stock:
                    least = max(least, stock - now.stock)
                else:
                    below = min(below, stock - now.stock)
        own |= now.serve(kind, values, price, stock, version, flag)[2]
    return [*map(int, results), -1, least, below, int(priced), int(own), 0, 0, 0, 0, *now.state()]


def after_chunk(results: list[int], start: list[int]) -> tuple[bool, list[int]]:
    """Whether a chunk's results cover ``start``, and the state they lead to (a guess if not)."""
    guess, exact = results[:6], results[6:12]
    if start == guess:
        return True, exact
    if start[0] == DELETED:  # no request brings a product back
        return True, start
    if start[0] != LIVE or guess[0] != LIVE:
        return False, start if exact[0] == guess[0] else exact
    rows = range(12, len(results), 15)
    at = next((k for k in rows if results[k] == start[1]), rows[-1])
    version, least, below, priced, own, *unchanged = results[at:at + 9]
    end, more = results[at + 9:at + 15], start[5] - guess[5]
    holds = least <= more < below and not (priced and start[4] != guess[4])
    if version >= 0:
        return holds and (bool(own) or unchanged != start[2:]), end
    left = end[5] + more
    values = end[2:] if own else [*start[2:5], left if holds else max(left, 0)]
    return holds, [end[0], start[1] + end[1], *values]


def _items(column: pa.Array) -> list:
    # Over NumPy this takes a tenth of the time, but there a null turns integers into floats.
    return column.to_pylist() if column.null_count else column.to_numpy(zero_copy_only=False).tolist()


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of a timeline one by one, with the two value hashes in one tuple.

    What a kind of request does not have is -1.
    """
    for batch in batches:
        columns = [_items(batch.column(c)) for c in ("sku", "number", "kind", "source", "seq", "ts")]
        columns += [_items(batch.column(c).fill_null(-1)) for c in ("values1", "values2", "price", "stock", "version", "flag")]
        for sku, number, kind, source, seq, ts, a, b, *rest in zip(*columns):
            yield sku, number, kind, source, seq, ts, (a, b), *rest


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 8192) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield batch()
            held = []
    if held:
        yield batch()


_RESULTS = pa.schema([("sku", pa.string()), ("number", pa.int64()), ("results", pa.list_(pa.int64()))])
_LINKS = pa.schema([("sku", pa.string()), ("number", pa.int64()), ("state", pa.list_(pa.int64())), ("holds", pa.bool_())])
_DECIDED = pa.schema([("sku", pa.string()), ("number", pa.int64()), ("source", pa.int32()), ("seq", pa.int64()),
                      ("ts", pa.int64()), ("outcome", pa.string()), ("version_after", pa.int32()),
                      ("sets", pa.bool_()), ("price", pa.int64()), ("stock", pa.int64())])


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        chunk = None
        for sku, number, kind, _, _, _, values, price, stock, version, flag in _requests(batches):
            if kind == STATE:
                if chunk:
                    yield *chunk, chunk_results(start, requests)
                chunk, start, requests = (sku, number), [flag, version, *values, price, stock], []
            else:
                requests.append((kind, values, price, stock, version, flag))
        if chunk:
            yield *chunk, chunk_results(start, requests)
    return _batches(rows(), _RESULTS)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each product's first chunk on: the state a chunk starts from, and whether its replay holds for it."""
    def rows() -> Iterator[tuple]:
        before = None
        for batch in batches:
            for sku, number, results in zip(*(batch.column(c).to_pylist() for c in ("sku", "number", "results"))):
                state = state if sku == before else results[:6]  # the first chunk's start is known
                holds, after = after_chunk(results, state)
                yield sku, number, state, holds
                before, state = sku, after
    return _batches(rows(), _LINKS)


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcome of every request, and before the next chunk a row without source with the state reached."""
    def rows() -> Iterator[tuple]:
        chunk = None

        def end() -> tuple:
            return *chunk, -1, None, None, str(product.life), product.version, False, product.price, product.stock
        for sku, number, kind, source, seq, ts, values, price, stock, version, flag in _requests(batches):
            if kind == STATE:
                if chunk:
                    yield end()
                chunk, product = (sku, number), product_from([flag, version, *values, price, stock])
                continue
            outcome, changed, sets = product.serve(kind, values, price, stock, version, flag)
            after = product.version if changed or outcome == "EDITED" else None
            yield sku, number, source, seq, ts, outcome, after, sets, product.price, product.stock
        if chunk:
            yield end()
    return _batches(rows(), _DECIDED)


def _values_of(df: DataFrame) -> list[F.Column]:
    """Two hashes of a row's values besides stock, its price in cents and its stock."""
    values = [F.col("name"), F.coalesce("description", F.lit("")), F.col("category"), F.col("price"), F.col("weight_kg")]
    return [F.xxhash64(*values).alias("values1"), F.hash(*values).cast("long").alias("values2"),
            (F.col("price") * 100).cast("long").alias("price"), F.col("stock").cast("long").alias("stock")]


def _with_states(events: DataFrame, states: DataFrame) -> DataFrame:
    """Each chunk's requests in order behind the state it starts from."""
    state = F.col("state")
    first = states.select("sku", "number", F.lit(STATE).alias("kind"), state[2].alias("values1"), state[3].alias("values2"),
                          state[4].alias("price"), state[5].alias("stock"), state[1].alias("version"), state[0].cast("int").alias("flag"))
    return first.unionByName(events, allowMissingColumns=True)


def replay_timeline(events: DataFrame, products: DataFrame, keep: Callable[[DataFrame, str], DataFrame],
                    chunk_bits: int = 10) -> DataFrame:
    """Decide all ``events`` in the order ``at, source, seq`` of each SKU.

    Returns their rows with ``outcome``, ``version_after``, ``sets`` (whether it
    set the product's values), ``price`` in cents and ``stock`` as the request
    left them; ``number`` orders the requests of a SKU.  Rows with ``source`` -1
    hold the state at the end of each chunk, with the product's life as
    ``outcome``.  ``keep`` stores a table and reads it back.  A chunk spans
    2 ** ``chunk_bits`` rows.
    """
    order = ["sku", "at", "source", "seq"]
    # The id of a row after sorting is its place among all rows.
    events = keep(events.repartitionByRange(*order).sortWithinPartitions(*order).drop("at").withColumn(
        "number", F.monotonically_increasing_id()).withColumn("ts", F.unix_micros("ts")), "timeline")
    begin = F.shiftleft(F.shiftright("number", chunk_bits), chunk_bits)

    def by_chunk(rows: DataFrame) -> DataFrame:
        return rows.withColumn("chunk", begin).repartition("sku", "chunk").sortWithinPartitions(
            "sku", "number", "kind").drop("chunk")

    stored = products.select("sku", F.array(F.when(F.col("deleted_at").isNull(), LIVE).otherwise(DELETED).cast("long"),
                                            F.col("version").cast("long"), *_values_of(products)).alias("state"))
    nothing = F.array(*[F.lit(0).cast("long")] * 6)
    chunks = events.select("sku", begin.alias("number")).distinct().join(stored, "sku", "left").withColumn(
        "state", F.coalesce("state", nothing))
    chunks = keep(chunks.withColumn("chunks", F.count("*").over(Window.partitionBy("sku"))), "timeline_chunks")
    states = chunks.where("chunks = 1").select("sku", "number", "state")

    guessed = chunks.where("chunks > 1").select("sku", "number", "state")
    results, turn = None, 0
    while not guessed.isEmpty():
        mine = events.withColumn("chunk", begin).join(guessed.select("sku", F.col("number").alias("chunk")), ["sku", "chunk"],
                                                      "left_semi").drop("chunk")
        new = by_chunk(_with_states(mine, guessed)).mapInArrow(_replay, "sku string, number long, results array<long>")
        if results is not None:
            new = results.join(guessed, ["sku", "number"], "left_anti").unionByName(new)
        results = keep(new, f"timeline_results_{turn}")
        links = keep(results.repartition("sku").sortWithinPartitions("sku", "number").mapInArrow(
            _link, "sku string, number long, state array<long>, holds boolean"), f"timeline_links_{turn}")
        guessed, turn = links.where("not holds").drop("holds"), turn + 1
    if turn:
        states = states.unionByName(links.drop("holds"))
    decided = by_chunk(_with_states(events, states)).mapInArrow(_decide, DECIDED)
    return keep(decided.withColumn("ts", F.timestamp_micros("ts")), "timeline_decided")


class ShopReplay(NamedTuple):
    outcomes: DataFrame    # one row per feed row, change and purchase
    products: DataFrame    # the whole catalog afterwards
    checkout: co.CheckoutRun
    import_events: DataFrame


def replay_shop(feed: DataFrame, changes: DataFrame, purchases: DataFrame, payments: DataFrame, products: DataFrame,
                keys: DataFrame, orders: DataFrame, lines: DataFrame, outbox: DataFrame, id_bases: tuple[int, int, int],
                keep: Callable[[DataFrame, str], DataFrame], chunk_bits: int = 10) -> ShopReplay:
    """Serve feed rows, catalog changes and purchases in the order in which they arrived.

    A row arrives at the latest ``ts`` of its table's rows up to its ``seq``;
    at the same time feed rows come first, then changes, then purchases.
    ``id_bases`` are the largest stored ids of products, order lines and outbox
    events; new ids follow them by ``seq``.
    """
    def timed(df: DataFrame) -> DataFrame:
        return running_max(df, "seq", "ts", "at").withColumn("at", F.unix_micros("at"))

    none = F.lit(None)
    rows = keep(timed(feed_validate(feed, keep=["ts"])), "checked_feed")
    judged = keep(timed(judge_requests(changes)), "judged_changes")
    checked = purchase_validate(purchases)
    requests = checked.filter("valid").withColumn("fingerprint", co.fingerprint(
        F.col("sku"), F.col("quantity"), F.col("payment_token"))).drop("valid", "reasons")
    begun = co.idempotency_begin(requests, keys).drop("fingerprint")
    decisions = keep(co.settle_payments(begun, payments, orders), "decisions")
    owners = co.key_owners(decisions)

    imports = rows.where(F.size("reasons") == 0).select(
        "sku", "at", F.lit(0).alias("source"), "seq", "ts", F.lit(FEED).alias("kind"), *_values_of(rows),
        none.cast("long").alias("version"), none.cast("int").alias("flag"))
    kind = F.when(F.col("action") == "create", CREATE).when(F.col("action") == "edit", EDIT).otherwise(DELETE)
    edits = judged.where("pre_outcome is null").select(
        "sku", "at", F.lit(1).alias("source"), "seq", "ts", kind.alias("kind"), *_values_of(judged),
        F.col("expected_version").alias("version"), none.cast("int").alias("flag"))
    arrivals = timed(purchases.select("seq", "ts")).select("seq", "at")
    sales = owners.join(arrivals, "seq").select(
        "sku", "at", F.lit(2).alias("source"), "seq", "ts", F.lit(PURCHASE).alias("kind"), none.cast("long").alias("values1"),
        none.cast("long").alias("values2"), none.cast("long").alias("price"), F.col("quantity").cast("long").alias("stock"),
        none.cast("long").alias("version"), (F.col("payment_outcome") == "APPROVED").cast("int").alias("flag"))
    decided = replay_timeline(imports.unionByName(edits).unionByName(sales), products, keep, chunk_bits)

    price = (F.col("price") / 100).cast("decimal(12,2)")
    sold = decided.where("source = 2 and outcome != 'PRODUCT_NOT_FOUND'").select(
        "seq", price.alias("price"), F.col("stock").cast("int").alias("available"), "outcome", "version_after")
    served = owners.join(sold.drop("version_after"), "seq", "left").withColumn("amount", F.col("price") * F.col("quantity"))
    served = keep(served, "served")
    product_base, line_base, event_base = id_bases
    last_feed = feed.agg(F.max("seq")).first()[0] or 0
    run = co.settle_checkout(checked, decisions, served, products, keys, orders, lines, outbox,
                             event_base + last_feed + 1, line_base)

    no_total = none.cast("decimal(12,2)").alias("order_total")
    own = decided.where("source in (0, 1)").select("source", "seq", "outcome", "version_after")
    early = rows.where(F.size("reasons") > 0).select(F.lit(0).alias("source"), "seq", F.lit("REJECTED").alias("outcome"))
    early = early.unionByName(judged.where("pre_outcome is not null").select(
        F.lit(1).alias("source"), "seq", F.col("pre_outcome").alias("outcome")))
    catalog = own.unionByName(early, allowMissingColumns=True).select(
        F.element_at(F.array(*map(F.lit, SOURCES)), F.col("source") + 1).alias("source"), "seq", "outcome",
        F.lit(False).alias("replayed"), "version_after", no_total)
    bought = run.outcomes.join(sold.select("seq", "version_after"), "seq", "left").join(
        run.new_orders.select("seq", F.col("total_amount").alias("order_total")), "seq", "left")
    outcomes = catalog.unionByName(bought.select(F.lit(SOURCES[2]).alias("source"), "seq", "outcome", "replayed",
                                                 "version_after", "order_total"))
    accepted = feed.select("seq", "ts", "import_job_id").join(decided.where("source = 0 and outcome = 'IMPORTED'").select(
        "seq", "sku"), "seq")
    return ShopReplay(outcomes, _catalog_after(products, decided, rows, judged, product_base), run,
                      product_imported_events(accepted, event_base).drop("import_job_id"))


def _catalog_after(products: DataFrame, decided: DataFrame, rows: DataFrame, judged: DataFrame, id_base: int) -> DataFrame:
    """The catalog after all requests: untouched products, and changed or new ones with their last values."""
    happened = F.col("source") >= 0
    moved = F.col("sets") | F.col("outcome").isin("DELETED", "ALLOCATED")
    setting = F.when(F.col("sets"), F.col("number"))
    ends = decided.groupBy("sku").agg(
        F.max_by(F.struct(F.col("stock"), F.col("version_after").alias("version")), F.when(~happened, F.col("number"))).alias("end"),
        F.max_by(F.struct("source", "seq"), setting).alias("last"),
        F.min_by(F.struct("source", "seq", "ts"), setting).alias("first"),
        F.max_by("ts", F.when(moved, F.col("number"))).alias("updated_at"),
        F.max(F.when(F.col("outcome") == "DELETED", F.col("ts"))).alias("deleted_at")).where("updated_at is not null")
    kept = [c for c in VALUE_COLUMNS if c != "stock"]
    values = rows.select(F.lit(0).alias("source"), "seq", *kept).unionByName(judged.select(F.lit(1).alias("source"), "seq", *kept))
    changed = ends.select("*", "last.*").join(values, ["source", "seq"], "left").withColumn("set", F.col("last").isNotNull())
    old = products.select("sku", "id", "created_at", *[F.col(c).alias("old_" + c) for c in kept])
    after = changed.join(old, "sku", "left").select(
        F.coalesce("id", next_id(id_base, 2 * F.col("first.seq") + F.col("first.source"))).alias("id"), "sku",
        *[F.when(F.col("set"), F.col(c)).otherwise(F.col("old_" + c)).alias(c) for c in kept],
        F.col("end.stock").cast("int").alias("stock"), F.col("end.version").alias("version"), "deleted_at",
        F.coalesce("created_at", "first.ts").alias("created_at"), "updated_at")
    untouched = products.join(ends.select("sku"), "sku", "left_anti")
    return untouched.select(PRODUCT_COLUMNS).unionByName(after.select(PRODUCT_COLUMNS))

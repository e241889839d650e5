"""Ordered computations per key that stay parallel when one key is hot.

``exclusive_prefix_sum`` is a two-level running sum: rows are cut into
buckets of consecutive ``seq`` values, bucket totals are summed per key, and
each row adds its in-bucket running sum to its bucket's offset.  A key that
holds a third of all rows is therefore spread over many tasks, one bucket
each, instead of one window partition.

``allocate_in_order`` serves requests per key in ``seq`` order, all or
nothing each, from a finite capacity (stock).  A refused request takes
nothing, so this is not a running sum.  It is solved exactly in rounds.  With
a capacity from 2**k on and below 2**(k+1), every request below 2**k fits until
the capacity first falls below 2**k, and the first larger request that fits
takes it there too.  One prefix sum over the small requests finds that point,
so a round lowers k by at least one, whatever the number of requests.

``serve_in_order`` does the same for whole tables.  Most keys have few requests
and are served one after the other where their rows are; only busy keys take
the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import shared_root

DEFAULT_BUCKET = 1 << 20
BUSY = 1 << 20  # requests from which on a key is not served by one task


def exclusive_prefix_sum(df: DataFrame, key, order, value, out: str,
                         bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``key`` that sort
    before the row by ``order``.

    ``key`` and ``order`` are a column name or a list of names; the first
    ``order`` column must be numeric (a long or a timestamp), and buckets are
    ``bucket`` units of it wide.  Rows must be unique on ``key`` + ``order``.
    ``value`` is a column name or a Column.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    first = F.col(orders[0])
    if dict(df.dtypes)[orders[0]].startswith("timestamp"):
        first = F.unix_micros(first)
    with_b = (df.withColumn("_bucket", F.floor(first / F.lit(bucket)).cast("bigint"))
              .withColumn("_value", value if not isinstance(value, str) else F.col(value)))
    sums = with_b.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_bsum"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_bucket", F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_boff"))
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(*orders)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (with_b.join(offsets, [*keys, "_bucket"])
            .withColumn(out, (F.col("_boff") + F.coalesce(F.sum("_value").over(inside), F.lit(0))).cast("bigint"))
            .drop("_bucket", "_boff", "_value"))


def running_max(df: DataFrame, order: str, value: str, out: str, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out``: the largest ``value`` of all rows up to and with each row by ``order``, a unique number.

    Only the largest value of each bucket of rows meets in one task.
    """
    with_b = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)).cast("bigint"))
    tops = with_b.groupBy("_bucket").agg(F.max(value).alias("_top"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("_bucket", F.max("_top").over(before).alias("_before"))
    inside = F.max(value).over(Window.partitionBy("_bucket").orderBy(order))
    return with_b.join(tops, "_bucket").withColumn(out, F.greatest(inside, "_before")).drop("_bucket", "_before")


def position_in_group(df: DataFrame, key, order, out: str, bucket: int) -> DataFrame:
    """Add ``out``: the 1-based place of each row within its ``key`` by ``order``,
    computed with ``exclusive_prefix_sum`` so a hot key spans many tasks."""
    counted = exclusive_prefix_sum(df, key, order, F.lit(1), "_before", bucket)
    return counted.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_before")


def allocate_in_order(candidates: DataFrame, capacity: DataFrame, key: str = "sku",
                      bucket: int = DEFAULT_BUCKET, stored_input: bool = False) -> DataFrame:
    """Return ``key, seq, quantity`` of the candidates that get their quantity.

    ``candidates``: ``key, seq, quantity`` (quantity > 0) of requests that
    would take stock if enough is left.  ``capacity``: ``key, cap``, one row
    per key.  Round state is checkpointed to the shared folder, so no round
    recomputes an earlier one; ``stored_input`` says the candidates already
    come from stored data and need no checkpoint of their own.
    """
    shared_root(candidates.sparkSession)
    rows = candidates.select(key, "seq", "quantity")
    rows = rows if stored_input else rows.checkpoint()
    state = capacity.select(key, F.col("cap").cast("bigint").alias("cap"), F.lit(-1).cast("bigint").alias("after"))
    taken: DataFrame | None = None
    while True:
        # The largest power of two within the capacity parts small requests from large ones.
        floor = F.expr("shiftleft(1L, length(bin(cap)) - 1)")
        work = rows.join(state, key).filter(
            (F.col("seq") > F.col("after")) & (F.col("quantity") <= F.col("cap"))).withColumn("floor", floor)
        small = F.col("quantity") < F.col("floor")
        work = exclusive_prefix_sum(work, key, "seq", F.when(small, F.col("quantity")).otherwise(0), "_before",
                                    bucket).checkpoint()
        left = F.col("cap") - F.col("_before") - F.col("quantity")
        falls = F.when(small, left < F.col("floor")).otherwise(left >= 0)
        ends = work.filter(falls).groupBy(key).agg(
            F.min_by(F.struct("seq", left.alias("cap")), "seq").alias("end")).checkpoint()
        before_end = F.col("end").isNull() | (F.col("seq") < F.col("end.seq"))
        served = work.join(ends, key, "left").filter(
            (small & before_end) | (F.col("seq") == F.col("end.seq"))).select(key, "seq", "quantity")
        taken = served if taken is None else taken.unionByName(served)
        state = ends.select(key, F.col("end.cap").alias("cap"), F.col("end.seq").alias("after")).filter("cap > 0")
        if state.isEmpty():
            return taken


def _serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what is left before each request and whether it gets what it wants; rows come by key, numbered from 1."""
    left = None
    for batch in batches:
        available, allocated = [], []
        places, wants, caps = (batch.column(c).to_pylist() for c in ("_place", "_wants", "_cap"))
        for place, want, cap in zip(places, wants, caps):
            if place == 1:
                left = cap
            fits = want is not None and left is not None and want <= left
            available.append(left)
            allocated.append(fits)
            if fits:
                left -= want
        kept = [c for c in batch.schema.names if c not in ("_place", "_wants", "_cap")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(available, pa.int32()), pa.array(allocated, pa.bool_())],
            names=[*kept, "available", "allocated"])


def serve_in_order(rows: DataFrame, key: str, order: str, wants, cap: str, busy: int = BUSY,
                   bucket: int = DEFAULT_BUCKET, counted: DataFrame | None = None) -> DataFrame:
    """Add ``available``, what is left of ``cap`` before each row of ``key`` by ``order``, and ``allocated``.

    A row takes what it ``wants`` (a column; null: nothing) if that much is
    left, else nothing.  Keys with more than ``busy`` rows are served in rounds
    over all tasks.  To find them, the rows of ``counted`` are counted, by
    default ``rows``: give stored rows with the same keys if ``rows`` take work.
    """
    shared_root(rows.sparkSession)
    names = [F.col(c) for c in rows.columns]
    crowded = (rows if counted is None else counted).groupBy(key).count().where(F.col("count") > busy).select(key).checkpoint()
    some = not crowded.isEmpty()
    few = rows.join(F.broadcast(crowded), key, "left_anti") if some else rows
    # Numbering the rows puts those of a key in one task and in order; rows joined by key are there already and do not move.
    few = few.select(*names, wants.alias("_wants"), F.col(cap).alias("_cap"),
                     F.row_number().over(Window.partitionBy(key).orderBy(order)).alias("_place"))
    schema = rows.select(*names, F.lit(None).cast("int").alias("available"), F.lit(True).alias("allocated")).schema
    served = few.mapInArrow(_serve, schema)
    if not some:
        return served
    many = rows.join(F.broadcast(crowded), key, "left_semi").select(*names, wants.alias("_wants")).checkpoint()
    asking = many.where(F.col("_wants") <= F.col(cap)).select(key, F.col(order).alias("seq"), F.col("_wants").alias("quantity"))
    taken = allocate_in_order(asking, many.select(key, F.col(cap).alias("cap")).distinct(), key, bucket, stored_input=True)
    marked = many.join(taken.select(F.col("seq").alias(order), F.lit(True).alias("_taken")), order, "left").withColumn(
        "allocated", F.coalesce("_taken", F.lit(False)))
    used = exclusive_prefix_sum(marked, key, order, F.when(F.col("allocated"), F.col("_wants")).otherwise(0), "_used", bucket)
    return served.unionByName(used.select(*names, (F.col(cap) - F.col("_used")).cast("int").alias("available"), "allocated"))

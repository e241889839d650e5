"""Event outbox: building envelopes, routing, the pending queue, history and
folding delivery acknowledgements back into event states."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.json import parse_json_text
from shopflow.functions.labels import plain_money
from shopflow.operators.sequence import exclusive_prefix_sum, position_in_group
from shopflow.sources.tables import OUTBOX_COLUMNS

MAX_RETRIES = 5
DEFAULT_RELAY_BATCH = 100

# Event type -> topic, exact and case-sensitive.
TOPICS = {
    "ImportRequested": "import-requested",
    "ProductImported": "product-imported",
    "OrderPlaced": "order-placed",
}
AGGREGATE_TYPES = {
    "ImportRequested": "import-job",
    "ProductImported": "product",
    "OrderPlaced": "order",
}


def _topic_of(event_type: F.Column) -> F.Column:
    mapping = F.create_map(*[F.lit(x) for pair in TOPICS.items() for x in pair])
    return F.try_element_at(mapping, event_type)


def import_requested_envelopes(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        F.concat(F.lit("job:"), F.col("id")).alias("source"),
        F.lit("import-job").alias("aggregate_type"), F.col("id").alias("aggregate_id"),
        F.lit("ImportRequested").alias("event_type"),
        F.to_json(F.struct(F.col("id").alias("importJobId"))).alias("payload"))


def product_imported_envelopes(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        F.concat(F.lit("row:"), F.col("seq").cast("string")).alias("source"),
        F.lit("product").alias("aggregate_type"), F.col("sku").alias("aggregate_id"),
        F.lit("ProductImported").alias("event_type"),
        F.to_json(F.struct(F.col("sku"), F.col("import_job_id").alias("importJobId"))).alias("payload"))


def order_placed_payload(order_id: F.Column, sku: F.Column, quantity: F.Column,
                         total: F.Column) -> F.Column:
    return F.to_json(F.struct(order_id.alias("orderId"), sku.alias("sku"),
                              quantity.alias("quantity"), plain_money(total).alias("total")))


def order_placed_envelopes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One OrderPlaced per CONFIRMED order with lines, naming its lowest-id line."""
    first_line = lines.groupBy("order_id").agg(
        F.min_by(F.struct("product_sku", "quantity"), "id").alias("l"))
    confirmed = orders.filter(F.col("status") == "CONFIRMED").join(
        first_line.withColumnRenamed("order_id", "id"), "id")
    return confirmed.select(
        F.concat(F.lit("order:"), F.col("id")).alias("source"),
        F.lit("order").alias("aggregate_type"), F.col("id").alias("aggregate_id"),
        F.lit("OrderPlaced").alias("event_type"),
        order_placed_payload(F.col("id"), F.col("l.product_sku"), F.col("l.quantity"),
                             F.col("total_amount")).alias("payload"))


def outbox_build(jobs: DataFrame, accepted: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The three envelope kinds: per job, per accepted feed row, per confirmed order."""
    return (import_requested_envelopes(jobs)
            .unionByName(product_imported_envelopes(accepted))
            .unionByName(order_placed_envelopes(orders, lines)))


class Routed(NamedTuple):
    rows: DataFrame
    unroutable: DataFrame


def outbox_route(events: DataFrame) -> Routed:
    """Topic by event type; routed events become PENDING with no retries."""
    topic = _topic_of(F.col("event_type"))
    routed = topic.isNotNull()
    rows = events.select(
        "id", "event_type", topic.alias("topic"),
        F.when(routed, F.lit("PENDING")).alias("status"),
        F.when(routed, F.lit(0)).alias("retry_count"),
        routed.alias("routed"))
    return Routed(rows=rows, unroutable=rows.filter(~F.col("routed")))


def outbox_pending(outbox: DataFrame, n: int = DEFAULT_RELAY_BATCH) -> DataFrame:
    """The ``n`` oldest PENDING events (by created_at, then id) with their place."""
    pending = outbox.filter(F.col("status") == "PENDING")
    head = pending.orderBy("created_at", "id").limit(n)
    place = F.row_number().over(Window.orderBy("created_at", "id"))
    return head.select(place.alias("position"), *OUTBOX_COLUMNS)


def outbox_history(outbox: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Every event of the chosen (aggregate_type, aggregate_id) pairs, with its
    1-based place in its aggregate by created_at, then id."""
    chosen = outbox.join(aggregates.select("aggregate_type", "aggregate_id").distinct(),
                         ["aggregate_type", "aggregate_id"], "left_semi")
    # Hour-wide buckets of created_at spread a busy aggregate over many tasks.
    placed = position_in_group(chosen, ["aggregate_type", "aggregate_id"], ["created_at", "id"],
                               "position", bucket=3_600_000_000)
    return placed.select(*OUTBOX_COLUMNS, "position")


def outbox_apply_attempts(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Fold delivery acknowledgements (in ``seq`` order) into event states.

    Only PENDING events change.  The deciding attempt of an event is its first
    success, or the failure that brings ``retry_count`` to the limit,
    whichever comes first; later attempts are no-ops.  Repeated attempt rows
    (same ``seq``) count once, and attempts on unknown events are ignored.
    """
    once = attempts.groupBy("seq").agg(F.first("event_id").alias("event_id"),
                                       F.first("ts").alias("ts"),
                                       F.first("succeeded").alias("succeeded"))
    pending = outbox.filter(F.col("status") == "PENDING").select(
        F.col("id").alias("event_id"), F.col("retry_count").alias("r0"))
    mine = once.join(pending, "event_id")
    failure = F.when(~F.col("succeeded"), 1).otherwise(0)
    counted = exclusive_prefix_sum(mine, "event_id", "seq", failure, "_fails_before")
    marked = counted.withColumn("_fails", F.col("_fails_before") + failure).withColumn(
        "_decides", F.col("succeeded") | (F.col("r0") + F.col("_fails") >= MAX_RETRIES))
    decided = marked.groupBy("event_id").agg(
        F.min_by(F.struct("succeeded", "ts", "_fails"), F.when(F.col("_decides"), F.col("seq")))
        .alias("d"),
        F.max(F.when(F.col("_decides"), True)).alias("_has"),
        F.sum(F.when(~F.col("succeeded"), 1).otherwise(0)).alias("_all_fails"))
    joined = outbox.join(decided.withColumnRenamed("event_id", "id"), "id", "left")
    is_pending = F.col("status") == "PENDING"
    ended = is_pending & F.coalesce(F.col("_has"), F.lit(False))
    published = ended & F.col("d.succeeded")
    retries = (F.when(ended, F.col("retry_count") + F.col("d._fails"))
               .when(is_pending & F.col("_all_fails").isNotNull(), F.col("retry_count") + F.col("_all_fails"))
               .otherwise(F.col("retry_count")))
    return joined.select(
        "id", "aggregate_type", "aggregate_id", "event_type", "topic", "payload",
        F.when(published, F.lit("PUBLISHED")).when(ended, F.lit("FAILED"))
        .otherwise(F.col("status")).alias("status"),
        retries.cast("int").alias("retry_count"), "created_at",
        F.when(ended, F.col("d.ts")).otherwise(F.col("processed_at")).alias("processed_at"))


def messages_of(events: DataFrame) -> DataFrame:
    """The message of each event: ``topic``, ``key`` (aggregate id), ``value``."""
    return events.select(F.col("id").alias("event_id"), "topic", F.col("aggregate_id").alias("key"),
                         F.col("payload").alias("value"))


def after_send(events: DataFrame, answers: DataFrame | None) -> DataFrame:
    """PENDING events after they were sent once.

    ``answers``: ``event_id, succeeded``; an event without an answer failed.  None
    stands for success throughout.  A success makes an event PUBLISHED, the
    failure that brings ``retry_count`` to the limit makes it FAILED.
    """
    if answers is None:
        told = events.withColumn("_ok", F.lit(True))
    else:
        good = answers.filter("succeeded").select(F.col("event_id").alias("id"), F.lit(True).alias("_ok")).distinct()
        told = events.join(good, "id", "left").withColumn("_ok", F.coalesce("_ok", F.lit(False)))
    retries = F.col("retry_count") + (~F.col("_ok")).cast("int")
    status = F.when(F.col("_ok"), "PUBLISHED").when(retries >= MAX_RETRIES, "FAILED").otherwise("PENDING")
    changed = {"status": status, "retry_count": retries,
               "processed_at": F.when(status != "PENDING", F.current_timestamp())}
    return told.select(*[changed.get(c, F.col(c)).alias(c) for c in OUTBOX_COLUMNS])


ORDER_MESSAGE = "order_id string, day date, sku string, quantity bigint, total decimal(12,2)"
DAILY_SALES = "day date, sku string, orders bigint, units bigint, revenue decimal(22,2)"


def read_order_messages(messages: DataFrame) -> DataFrame:
    """Add the fields of OrderPlaced messages; ``order_id`` is null if any field is missing or of the wrong kind.

    The day is that of the message time in UTC.
    """
    parsed = messages.withColumn("_json", parse_json_text(F.col("value")))

    def field(name: str, kind: str) -> F.Column:
        value = F.try_variant_get("_json", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind, F.try_variant_get("_json", f"$.{name}", kind.lower()))
    parsed = parsed.select("*", field("orderId", "STRING").alias("order_id"), field("sku", "STRING").alias("sku"),
                           field("quantity", "BIGINT").alias("quantity"), field("total", "STRING").alias("_total"))
    total = F.when(F.col("_total").rlike(r"\A-?[0-9]+\.[0-9]{2}\z"), F.col("_total").try_cast("decimal(12,2)"))
    good = F.col("sku").isNotNull() & F.col("quantity").isNotNull() & total.isNotNull()
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    return parsed.select("place", "ts", "value", F.when(good, F.col("order_id")).alias("order_id"), day.alias("day"), "sku",
                         "quantity", total.alias("total"))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Totals per day and product of orders that are each there once."""
    return orders.groupBy("day", "sku").agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("units"), F.sum("total").cast("decimal(22,2)").alias("revenue"))


def _is_object(parsed: F.Column) -> F.Column:
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(False))


def _text_of(parsed: F.Column, field: str) -> F.Column:
    """A string field of a parsed object, else null."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
    return F.when(_is_object(parsed) & (kind == "STRING"), F.try_variant_get(parsed, f"$.{field}", "string"))


def announced_sources(jobs: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What must have an event of its own, and its payload: every import job, and every confirmed order with lines."""
    envelopes = import_requested_envelopes(jobs).unionByName(order_placed_envelopes(orders, lines))
    return envelopes.select("event_type", "aggregate_type", "aggregate_id", F.col("payload").alias("needed"))


def event_reconciliation(outbox: DataFrame, jobs: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and import jobs whose events are missing, surplus, wrong or given up.

    Expected are one OrderPlaced per confirmed order with lines, one
    ImportRequested per job, and a ProductImported per accepted row of a COMPLETED
    job, found by the job its payload names ('' if it names none); those of other
    jobs are left out.  Payloads are compared as JSON values, whatever their
    spacing and the order of their fields.
    """
    events = outbox.filter(F.col("event_type").isin(*TOPICS)).select(
        "event_type", "aggregate_id", "status", parse_json_text(F.col("payload")).alias("json"))
    imported = F.col("event_type") == "ProductImported"
    events = events.select("event_type", F.when(imported, F.coalesce(_text_of(F.col("json"), "importJobId"), F.lit("")))
                           .otherwise(F.col("aggregate_id")).alias("source_id"), "status", F.to_json("json").alias("payload"))
    needed = announced_sources(jobs, orders, lines).select(
        "event_type", F.col("aggregate_id").alias("source_id"), F.lit(1).cast("bigint").alias("expected"),
        F.to_json(F.parse_json("needed")).alias("needed"))
    accepted = jobs.select(F.lit("ProductImported").alias("event_type"), F.col("id").alias("source_id"),
                           F.when(F.col("status") == "COMPLETED", F.col("accepted_rows")).cast("bigint").alias("expected"))
    source = ["event_type", "source_id"]
    # Equal payloads of a source count together, so a busy job's events shrink before they are moved.
    kinds = events.groupBy(*source, "payload").agg(
        F.count("*").alias("found"), F.count(F.when(F.col("status") == "FAILED", 1)).alias("given_up"))
    judged = kinds.join(needed.drop("expected"), source, "left")
    wrong = F.when(F.col("needed").isNotNull() & ~F.col("payload").eqNullSafe(F.col("needed")), F.col("found")).otherwise(0)
    found = judged.groupBy(*source).agg(F.sum("found").alias("found"), F.sum(wrong).alias("wrong_payload"),
                                        F.sum("given_up").alias("given_up"))
    expected = needed.drop("needed").unionByName(accepted).withColumn("known", F.lit(True))
    rows = expected.join(found, source, "full").filter(F.col("known").isNull() | F.col("expected").isNotNull())
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("expected", "found", "wrong_payload", "given_up")]
    return rows.select(*source, *counts).filter("expected != found or wrong_payload > 0 or given_up > 0")


def outbox_repair(outbox: DataFrame, jobs: DataFrame, orders: DataFrame, lines: DataFrame, id_base: int) -> DataFrame:
    """The whole outbox after repair, with a column ``action`` that is null for events left as they were.

    A source without an event gets one (WRITTEN).  An unreadable payload of a
    source's event is replaced (RESTORED).  Given-up events with a readable payload
    are released (RETRIED), also those of imported products.  All of these are
    then PENDING without retries.  New ids follow ``id_base``.
    """
    needed = announced_sources(jobs, orders, lines)
    events = outbox.withColumn("_json", parse_json_text(F.col("payload"))).join(
        needed.select("event_type", "aggregate_id", "needed"), ["event_type", "aggregate_id"], "left")
    json, failed = F.col("_json"), F.col("status") == "FAILED"
    product = ((F.col("event_type") == "ProductImported") & _text_of(json, "sku").isNotNull()
               & _text_of(json, "importJobId").isNotNull())
    action = (F.when(F.col("needed").isNotNull() & ~_is_object(json), "RESTORED")
              .when(failed & (F.col("needed").isNotNull() | product), "RETRIED"))
    fresh = {"status": F.lit("PENDING"), "retry_count": F.lit(0), "processed_at": F.lit(None).cast("timestamp")}
    events = events.withColumn("action", action)
    changed = {**fresh, "payload": F.when(F.col("action") == "RESTORED", F.col("needed")).otherwise(F.col("payload"))}
    kept = events.select(*[F.when(F.col("action").isNotNull(), changed[c]).otherwise(F.col(c)).alias(c) if c in changed
                           else F.col(c) for c in OUTBOX_COLUMNS], "action")
    made = orders.select(F.col("id").alias("aggregate_id"), F.lit("OrderPlaced").alias("event_type"), "created_at").unionByName(
        jobs.select(F.col("id").alias("aggregate_id"), F.lit("ImportRequested").alias("event_type"), "created_at"))
    missing = needed.join(outbox.select("event_type", "aggregate_id"), ["event_type", "aggregate_id"], "left_anti").join(
        made, ["event_type", "aggregate_id"])
    written = missing.select(
        (F.lit(id_base) + 1 + F.monotonically_increasing_id()).alias("id"), "aggregate_type", "aggregate_id", "event_type",
        _topic_of(F.col("event_type")).alias("topic"), F.col("needed").alias("payload"), fresh["status"].alias("status"),
        fresh["retry_count"].alias("retry_count"), "created_at", fresh["processed_at"].alias("processed_at"),
        F.lit("WRITTEN").alias("action"))
    return kept.unionByName(written)

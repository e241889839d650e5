"""Outbox jobs: envelopes, routing, the delivery queue, history and acknowledgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import imports as imp
from shopflow.operators import outbox as ob
from shopflow.plans.common import output_dir, store, tables


def outbox_build(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes for every job, every accepted feed row and every confirmed order."""
    jobs, feed, products, orders, lines = tables(
        spark, root, "import_jobs", "feed_rows", "products", "shop_orders", "order_lines")
    accepted = imp.screen_feed(feed, products).accepted
    return ob.outbox_build(jobs, accepted, orders, lines)


def outbox_route(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Route every stored event by its type; unroutable events set aside."""
    (outbox,) = tables(spark, root, "outbox_events")
    routed = ob.outbox_route(outbox)
    out = output_dir(spark, "outbox-route", out_dir)
    rows = store(spark, routed.rows, out, "routed")
    store(spark, rows.filter(~F.col("routed")), out, "unroutable")
    return rows


def outbox_pending(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The next batch of events to deliver."""
    (outbox,) = tables(spark, root, "outbox_events")
    return ob.outbox_pending(outbox, n)


def outbox_history(spark: SparkSession, root: str, aggregate_type: str = "product") -> DataFrame:
    """Full event history of every aggregate of one type."""
    (outbox,) = tables(spark, root, "outbox_events")
    chosen = outbox.filter(F.col("aggregate_type") == aggregate_type)
    return ob.outbox_history(outbox, chosen)


def outbox_apply_attempts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fold delivery acknowledgements into the outbox; writes the outbox table."""
    outbox, attempts = tables(spark, root, "outbox_events", "delivery_attempts")
    return store(spark, ob.outbox_apply_attempts(outbox, attempts),
                 output_dir(spark, "outbox-attempts", out_dir), "outbox_events")


def event_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders and import jobs that the outbox does not tell the truth about."""
    outbox, jobs, orders, lines = tables(spark, root, "outbox_events", "import_jobs", "shop_orders", "order_lines")
    return ob.event_reconciliation(outbox, jobs, orders, lines)


def outbox_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write missing events, restore unreadable ones and release given-up ones; writes the outbox table."""
    outbox, jobs, orders, lines = tables(spark, root, "outbox_events", "import_jobs", "shop_orders", "order_lines")
    out = output_dir(spark, "outbox-repair", out_dir)
    repaired = store(spark, ob.outbox_repair(outbox, jobs, orders, lines, imp.max_id(outbox)), out, "repaired")
    store(spark, repaired.drop("action"), out, "outbox_events")
    written = F.col("action") == "WRITTEN"
    return repaired.filter(F.col("action").isNotNull()).select(
        F.when(~written, F.col("id")).alias("event_id"), "event_type", "aggregate_id", "action")


# Reference SQL (DuckDB dialect) for the jobs above with default parameters.
OUTBOX_PENDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS position, *
FROM outbox_events WHERE status = 'PENDING'
ORDER BY created_at, id LIMIT 100
"""

OUTBOX_ROUTE_SQL = """
SELECT id, event_type, topic, status, retry_count, routed FROM (
  SELECT id, event_type,
         CASE event_type WHEN 'ProductImported' THEN 'product-imported'
                         WHEN 'OrderPlaced' THEN 'order-placed'
                         WHEN 'ImportRequested' THEN 'import-requested' END AS topic
  FROM outbox_events) e,
LATERAL (SELECT CASE WHEN topic IS NOT NULL THEN 'PENDING' END AS status,
                CASE WHEN topic IS NOT NULL THEN 0 END AS retry_count,
                topic IS NOT NULL AS routed)
"""

OUTBOX_HISTORY_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY aggregate_type, aggregate_id
                                  ORDER BY created_at, id) AS INTEGER) AS position
FROM outbox_events WHERE aggregate_type = 'product'
"""

# Reference SQL (DuckDB dialect) for folding delivery acknowledgements.
OUTBOX_APPLY_ATTEMPTS_SQL = """
WITH a AS (SELECT seq, any_value(ts) AS ts, any_value(event_id) AS event_id,
                  any_value(succeeded) AS succeeded
           FROM delivery_attempts GROUP BY seq),
p AS (SELECT a.*, e.retry_count AS r0,
             sum(CASE WHEN a.succeeded THEN 0 ELSE 1 END) OVER (PARTITION BY a.event_id ORDER BY a.seq) AS fails
      FROM a JOIN outbox_events e ON e.id = a.event_id AND e.status = 'PENDING'),
d AS (SELECT event_id,
             arg_min(succeeded, seq) FILTER (WHERE succeeded OR r0 + fails >= 5) AS ok,
             arg_min(ts, seq) FILTER (WHERE succeeded OR r0 + fails >= 5) AS at,
             arg_min(fails, seq) FILTER (WHERE succeeded OR r0 + fails >= 5) AS fails_then,
             count(*) FILTER (WHERE succeeded OR r0 + fails >= 5) AS ends,
             sum(CASE WHEN succeeded THEN 0 ELSE 1 END) AS all_fails
      FROM p GROUP BY event_id)
SELECT e.id, e.aggregate_type, e.aggregate_id, e.event_type, e.topic, e.payload,
       CASE WHEN d.ends > 0 AND d.ok THEN 'PUBLISHED' WHEN d.ends > 0 THEN 'FAILED' ELSE e.status END AS status,
       CAST(CASE WHEN d.ends > 0 THEN e.retry_count + d.fails_then
                 WHEN d.event_id IS NOT NULL THEN e.retry_count + d.all_fails
                 ELSE e.retry_count END AS INTEGER) AS retry_count,
       e.created_at,
       CASE WHEN d.ends > 0 THEN d.at ELSE e.processed_at END AS processed_at
FROM outbox_events e LEFT JOIN d ON d.event_id = e.id
"""

"""The live shop as one job: feeds, catalog changes and purchases on one timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.imports import max_id
from shopflow.operators.timeline import replay_shop
from shopflow.plans.common import append_rows, output_dir, store, tables


def shop_timeline(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Serve feed rows, catalog changes and purchases in the order they arrived; one outcome each.

    Writes the whole ``products`` table and the new rows of ``idem_keys``,
    ``shop_orders``, ``order_lines`` and ``outbox_events``.
    """
    out = output_dir(spark, "shop-timeline", out_dir)
    feed, changes, purchases, payments, products, keys, orders, lines, outbox = tables(
        spark, root, "feed_rows", "product_changes", "purchases", "payments", "products", "idem_keys", "shop_orders",
        "order_lines", "outbox_events")
    replay = replay_shop(feed, changes, purchases, payments, products, keys, orders, lines, outbox,
                         (max_id(products), max_id(lines), max_id(outbox)), lambda df, name: store(spark, df, out, name))
    store(spark, replay.products, out, "products")
    for name, df in (("idem_keys", replay.checkout.new_keys), ("shop_orders", replay.checkout.new_order_rows),
                     ("order_lines", replay.checkout.new_line_rows),
                     ("outbox_events", replay.import_events.unionByName(replay.checkout.new_events))):
        append_rows(spark, df, out, name)
    return store(spark, replay.outcomes, out, "outcomes")

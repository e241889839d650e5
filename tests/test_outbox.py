"""Delivery acknowledgements, routing and the relay queue.

Events and acknowledgements built here are made up for the tests.
"""

from datetime import datetime, timedelta

from shopflow.operators import outbox as ob
from shopflow.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1)


def _event(eid, status="PENDING", retries=0, etype="OrderPlaced"):
    return (eid, "order", f"o{eid}", etype, "order-placed", "{}", status, retries, T0 + timedelta(seconds=eid),
            None)


def test_apply_attempts(spark):
    outbox = spark.createDataFrame([_event(1), _event(2, retries=3), _event(3), _event(4, "PUBLISHED"),
                                    _event(5)], SCHEMAS["outbox_events"])
    t = lambda s: T0 + timedelta(minutes=s)
    attempts = spark.createDataFrame([
        (1, t(1), 1, False), (2, t(2), 1, True), (3, t(3), 1, False),   # published at t2, 1 retry
        (4, t(4), 2, False), (5, t(5), 2, False), (5, t(5), 2, False),  # duplicate seq counts once
        (6, t(6), 2, True),                                             # after FAILED: no-op
        (7, t(7), 3, False),                                            # stays pending, 1 retry
        (8, t(8), 4, False), (9, t(9), 99, True),                       # not pending / unknown
    ], SCHEMAS["delivery_attempts"])
    got = {r.id: r for r in ob.outbox_apply_attempts(outbox, attempts).collect()}
    assert (got[1].status, got[1].retry_count, got[1].processed_at) == ("PUBLISHED", 1, t(2))
    assert (got[2].status, got[2].retry_count, got[2].processed_at) == ("FAILED", 5, t(5))
    assert (got[3].status, got[3].retry_count, got[3].processed_at) == ("PENDING", 1, None)
    assert (got[4].status, got[4].retry_count) == ("PUBLISHED", 0)
    assert (got[5].status, got[5].retry_count) == ("PENDING", 0)


def test_route_sets_aside_unmapped(spark):
    events = spark.createDataFrame([_event(1), _event(2, etype="ProductDeleted"),
                                    _event(3, etype="orderplaced")], SCHEMAS["outbox_events"])
    routed = ob.outbox_route(events)
    got = {r.id: r for r in routed.rows.collect()}
    assert got[1].topic == "order-placed" and got[1].routed and got[1].retry_count == 0
    assert not got[2].routed and got[2].topic is None and got[2].status is None
    assert {r.id for r in routed.unroutable.collect()} == {2, 3}


def test_pending_is_oldest_first(spark):
    events = spark.createDataFrame([_event(i, "PENDING" if i % 2 else "PUBLISHED") for i in range(1, 30)],
                                   SCHEMAS["outbox_events"])
    got = ob.outbox_pending(events, 5).orderBy("position").collect()
    assert [r.id for r in got] == [1, 3, 5, 7, 9] and [r.position for r in got] == [1, 2, 3, 4, 5]

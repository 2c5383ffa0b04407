"""Missing events, compared with the stored tables order by order."""

import json
import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from orderpulse.plans import leaderboards, missing_events, orders, payments
from orderpulse.schemas import EVENT_KINDS


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_missing_events_match_the_stored_records(spark, base, tmp_path):
    path = str(tmp_path / "published")
    got = {(r.order_id, r.key): r for r in missing_events.publish_missing_events(spark, base, path).collect()}
    bad = {(r.topic, r.partition, r.offset) for r in leaderboards.event_quarantine(spark, base).collect()}
    times = defaultdict(list)
    for r in leaderboards.events(spark, base).collect():
        if (r.topic, r.partition, r.offset) not in bad:
            e = json.loads(r.value)
            t = datetime.fromisoformat(e["eventTime"])
            times[e["orderId"], r.key].append(t if t.tzinfo else t.replace(tzinfo=timezone.utc))
    stored = {r.order_id: r for r in orders.load_customer_order(spark, base).collect() if r.order_id}
    assert got.keys() == {(o, k) for o in stored for k in EVENT_KINDS} - times.keys() and got

    first = {r.order_id: r for r in orders.baskets(orders.order_records(spark, base)).collect()}
    status = {r.order_id: r.order_status for r in orders.current_order_status(spark, base).collect()}
    paid = defaultdict(list)
    for r in payments.load_payment_transaction(spark, base).collect():
        paid[r.order_id].append((r.processed_at, r.request_id, r.transaction_id, r.payment_status))
    for (order_id, key), r in got.items():
        value = json.loads(r.value)
        around = [t for k in ("customer", "payment", "shipment") for t in times[order_id, k]]
        want = min(times[order_id, "order"], default=None) or \
            (min(around) + (max(around) - min(around)) / 2 if around else stored[order_id].created_at.replace(tzinfo=timezone.utc))
        assert abs((datetime.fromisoformat(value["eventTime"]) - want).total_seconds()) <= 1e-6
        assert value["orderId"] == order_id and r.topic == f"{key}_created"
        if key == "customer":
            assert value["customerId"] == stored[order_id].customer_id and value["name"]
        elif key == "inventory":
            sent = [(i.id, i.quantity, i.totalPrice) for i in first[order_id]["items"]]
            assert [(i["id"], i["quantity"], i["totalPrice"]) for i in value["itemsOrdered"]] == sent
        elif key == "order":
            assert (value["orderStatus"], value["orderSummary"]) == (status.get(order_id), first[order_id].order_summary.asDict())
        elif key == "payment":
            assert (value["transactionId"], value["paymentStatus"]) == (max(paid[order_id])[2:] if paid[order_id] else (None, None))

    assert missing_events.publish_missing_events(spark, base, path).isEmpty()


def test_order_without_any_event(spark):
    """All records are made up for the test."""
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    from orderpulse import schemas as s
    at = datetime(2026, 1, 1, 12)
    summary = ("$2.00", "$0.00", "$0.00", "$2.00")
    rows = missing_events.missing_events(
        frame([], s.EVENT_ENVELOPE), frame([(1, "o1", 7, [(5, 1, "$2.00"), (None, None, None)], summary, at),
                                            (2, "", 7, [], summary, at)], s.ORDER_RECORD),
        frame([(1, 7, "A", "1", "a@b", at.date(), "x", "India", "s", "c", "p", "st", at)], s.PROFILE_RECORD),
        frame([], s.CATALOG_RECORD), frame([], s.PAYMENT_RECORD), frame([], s.SHIPMENT_RECORD),
        frame([], s.STATUS_RECORD)).collect()
    assert sorted(r.key for r in rows) == sorted(EVENT_KINDS)
    values = {r.key: json.loads(r.value) for r in rows}
    assert values["inventory"]["itemsOrdered"][0] == {
        "id": 5, "product": None, "material": None, "soldBy": None, "quantity": 1, "totalPrice": "$2.00"}
    assert len(values["inventory"]["itemsOrdered"]) == 2
    assert all(v is None for k, v in values["payment"].items() if k not in ("orderId", "eventTime"))
    assert values["shipment"]["deliveryTo"] is None
    assert {r.event_time for r in rows} == {at}

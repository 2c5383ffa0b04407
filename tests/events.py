"""Builders for small hand-made event tables used by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from orderpulse.schemas import EVENT_ENVELOPE

NOON = datetime(2026, 3, 1, 12, 0, tzinfo=timezone.utc)


def at(minutes: float = 0.0, seconds: float = 0.0) -> str:
    return (NOON + timedelta(minutes=minutes, seconds=seconds)).isoformat()


class EventLog:
    """Collects envelope rows with increasing offsets."""

    def __init__(self):
        self.rows = []

    def add(self, key, payload, raw=None, broker_delay_minutes=0.0):
        value = raw if raw is not None else json.dumps(payload)
        ts = NOON + timedelta(minutes=broker_delay_minutes)
        topic = f"{key}_created" if key else "order_created"
        self.rows.append((key, value, topic, 0, len(self.rows), ts))

    def order(self, oid, country, items, *, order_t=0.0, pay_t=0.0, ship_t=0.0, cust_t=0.0,
              inv_t=0.0, status="Confirmed", pay_status="paid", ship_status="Delivered"):
        self.add("customer", {"orderId": oid, "customerId": 1000, "name": "Test Person",
                              "address": country, "eventTime": at(cust_t)})
        self.add("inventory", {"orderId": oid, "itemsOrdered": [
            {"product": p, "material": m, "soldBy": "Shop", "quantity": q, "totalPrice": price}
            for p, m, q, price in items], "eventTime": at(inv_t)})
        self.add("order", {"orderId": oid, "orderStatus": status, "orderSummary": None,
                           "eventTime": at(order_t)})
        self.add("payment", {"orderId": oid, "paymentStatus": pay_status, "amount": "1",
                             "eventTime": at(pay_t)})
        self.add("shipment", {"orderId": oid, "shippingStatus": ship_status,
                              "eventTime": at(ship_t)})

    def frame(self, spark):
        return spark.createDataFrame(self.rows, EVENT_ENVELOPE)


def hand_case_log() -> EventLog:
    """Orders o1..o8: which count towards the leaderboards and which do not."""
    log = EventLog()
    log.order("o1", "India", [("Lamp", "Brass", 2, "₹200.00"), ("Mug", "Clay", 5, "₹50.00")])
    log.order("o2", "India", [("Lamp", "Brass", 3, "₹300.00")], pay_t=15, cust_t=-15)
    log.order("o3", "India", [("Mug", "Clay", 1, "₹10.00")], pay_t=15 + 1 / 60)
    log.order("o4", "Canada", [("Desk", "Oak", 1, "$1,234.50")], inv_t=40)
    log.order("o5", "Canada", [("Desk", "Oak", 1, "$1,234.50")], ship_status="Shipped")
    log.order("o6", "Canada", [("Desk", "Oak", 1, "$1,234.50")], pay_status="failed",
              status="Payment failed. Your order has been cancelled. Please try again.",
              ship_status=None)
    log.order("o7", "Canada", [])
    log.order("o8", "Canada", [("Mug", "Clay", 4, "n/a")])
    return log


EXPECTED_HAND_CASE = {
    ("Canada", "Desk", "Oak"): (1, "1234.50", 2, 1),
    ("Canada", "Mug", "Clay"): (4, "0.00", 1, 2),
    ("India", "Lamp", "Brass"): (5, "500.00", 1, 1),
    ("India", "Mug", "Clay"): (5, "50.00", 2, 2),
}

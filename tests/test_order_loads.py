"""Hand cases for the order, payment and shipment loads."""

import datetime as dt
from decimal import Decimal

from orderpulse.plans import orders as ords
from orderpulse.plans import payments as pay
from orderpulse.schemas import (CATALOG_RECORD, ORDER_RECORD, PAYMENT_RECORD, PROFILE_RECORD,
                                SHIPMENT_RECORD)

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def t(i):
    return T0 + dt.timedelta(minutes=i)


def frames(spark):
    # Made-up customers, offers and orders for the test.
    profiles = spark.createDataFrame([
        (1, 100, "Asha Rao", "m1", "e1", dt.date(1990, 1, 1), "female", "India", "S", "C", "1",
         "1 Road", t(0))], PROFILE_RECORD)
    catalog = spark.createDataFrame([
        (10, 500, "Lamp", "Brass", "Light", "Shop", Decimal("100.00"), Decimal("0.12"),
         Decimal("0.05"), t(0)),
        (11, 501, "Mug", "Clay", "Kitchen", "Shop", Decimal("19.99"), Decimal("0.08"),
         Decimal("0.15"), t(0))], CATALOG_RECORD)
    summary = ("₹259.97", "₹28.80", "₹19.00", "₹269.77")
    items = [(500, 2, "₹200.00"), (501, 3, "₹59.97"), (500, 9, "₹900.00"), (999, 1, "₹1.00")]
    orders = spark.createDataFrame([
        (20, "o1", 100, items, summary, t(1)),
        (21, "o1", 100, items[:1], summary, t(2)),          # client retry
        (22, "o2", 777, items[:1], summary, t(3)),          # unknown customer
        (23, "o3", 100, None, summary, t(4)),               # invalid
    ], ORDER_RECORD)
    return profiles, catalog, orders


def test_order_outcomes_and_lines(spark):
    profiles, catalog, orders = frames(spark)
    out = {r.request_id: r.outcome for r in ords.order_outcomes(orders, profiles).collect()}
    assert out == {20: "loaded", 21: "repeat", 22: "unknown_customer", 23: "invalid"}
    loaded = ords.loaded_orders(orders, profiles)
    lines = {(r.offer_id, r.quantity, str(r.total_price), r.position)
             for r in ords.order_products(loaded, catalog).collect()}
    assert lines == {(500, 2, "200.00", 0), (501, 3, "59.97", 1)}
    s = ords.order_summaries(loaded).collect()
    assert [(r.order_id, str(r.grand_total)) for r in s] == [("o1", "269.77")]
    rej = {(r.request_id, r.position, r.reason)
           for r in ords.order_rejects(orders, profiles, catalog).collect()}
    assert rej == {(21, None, "repeat"), (22, None, "unknown_customer"), (23, None, "null_field"),
                   (20, 3, "unknown_offer"), (20, 2, "repeated_offer")}


def test_summary_audit_flags_unpriced_items(spark):
    profiles, catalog, orders = frames(spark)
    loaded = ords.loaded_orders(orders, profiles)
    audit = ords.summary_audit(loaded, catalog).collect()
    assert len(audit) == 1 and audit[0].unpriced_items == 1


def test_pay_on_delivery_attempts_both_load(spark):
    profiles, _, orders = frames(spark)
    loaded = ords.loaded_orders(orders, profiles)
    payments = spark.createDataFrame([
        (30, t(5), None, "o1", "pay on delivery", None, "₹269.77", "pending", t(5)),
        (31, t(6), None, "o1", "pay on delivery", "cash", "₹269.77", "paid", t(6)),
        (32, t(7), "tx1", "o1", "prepaid", "upi", "₹269.77", "paid", t(7)),
        (33, t(8), "tx1", "o1", "prepaid", "upi", "₹269.77", "paid", t(8)),
        (34, t(9), "tx2", "zz", "prepaid", "upi", "₹1.00", "paid", t(9)),
        (35, t(9), "tx3", "o1", "prepaid", "upi", "n/a", "paid", t(9)),
    ], PAYMENT_RECORD)
    out = {r.request_id: r.outcome for r in pay.payment_outcomes(payments, loaded).collect()}
    assert out == {30: "loaded", 31: "loaded", 32: "loaded", 33: "repeat", 34: "unknown_order",
                   35: "invalid"}
    dims = {(r.dimension, r.name) for r in pay.payment_dimensions(payments).collect()}
    assert ("payment_method", "cash") in dims and len([d for d in dims if d[0] == "payment_method"]) == 2

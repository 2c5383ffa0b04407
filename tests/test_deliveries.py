"""Deliveries against stored tables.  All people, orders and payments are made up for the tests."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderpulse.operators.first_wins import mark_first
from orderpulse.plans import catalog, deliveries, orders, payments, recording
from orderpulse.plans.deliveries import Store, deliver, deliver_by_day
from orderpulse.sources.requests import RECORD_SCHEMAS


def at(day, minute=0):
    return dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def person(rid, customer, mobile, email, day):
    return (rid, customer, "Made Up", mobile, email, dt.date(1990, 1, 1), "female", "India", "S", "C", "1", "R", at(day))


def order(rid, oid, customer, day, offers=(1,)):
    money = ("₹1.00",) * 4
    return (rid, oid, customer, [(o, 1, "₹1.00") for o in offers], money, at(day))


def paid(rid, txn, oid, day):
    return (rid, at(day), txn, oid, "prepaid", "upi", "₹1.00", "paid", at(day))


def sent(rid, tracker, oid, day):
    return (rid, at(day), tracker, oid, ("A", "m", "R"), "Shipped", at(day))


ONE = Decimal(1)
RECORDS = {
    "catalog": [(1, 1, "Lamp", "Brass", "Light", "Shop", ONE, ONE, ONE, at(1)), (2, 2, "Lamp", "Steel", "Light", "Shop", ONE, ONE, ONE, at(3)),
                (3, 3, None, "Steel", "Light", "Shop", ONE, ONE, ONE, at(1))],
    "profile": [person(1, 10, "m1", "e1", 1), person(2, 11, "m2", "e1", 2), person(3, 12, "m3", "e3", 3), person(4, 12, "m4", "e4", 4)],
    "order": [order(1, "a", 10, 1, (1, 2, 2)), order(2, "b", 12, 1), order(3, "b", 10, 2), order(4, "c", 99, 2), order(5, None, 10, 2)],
    "payment": [paid(1, "t1", "b", 2), paid(2, "t1", "b", 4), paid(3, None, "a", 2), paid(4, None, "c", 3), paid(5, "t2", "x", 1)],
    "shipment": [sent(1, "k", "b", 1), sent(2, None, "a", 1), sent(3, "k2", "a", 4)],
    "status": [(1, "a", "Confirmed", at(1)), (2, "a", "Other", at(1)), (3, "b", None, at(1)), (4, "b", "Confirmed", at(2))],
}
#: (source, request id): outcome and day of loading.
EXPECTED = {
    ("catalog", 1): ("loaded", 1), ("catalog", 2): ("loaded", 3), ("catalog", 3): ("refused", None),
    ("profile", 1): ("loaded", 1), ("profile", 2): ("refused", None), ("profile", 3): ("loaded", 3), ("profile", 4): ("loaded", 4),
    ("order", 1): ("loaded", 1), ("order", 2): ("loaded", 3), ("order", 3): ("refused", None), ("order", 4): ("waiting", None),
    ("order", 5): ("refused", None), ("payment", 1): ("loaded", 3), ("payment", 2): ("refused", None),
    ("payment", 3): ("loaded", 2), ("payment", 4): ("waiting", None), ("payment", 5): ("waiting", None),
    ("shipment", 1): ("loaded", 3), ("shipment", 2): ("refused", None), ("shipment", 3): ("loaded", 4),
    ("status", 1): ("loaded", 1), ("status", 2): ("refused", None), ("status", 3): ("refused", None), ("status", 4): ("loaded", 3),
}


@pytest.fixture(scope="module")
def records(spark):
    return {kind: spark.createDataFrame(rows, RECORD_SCHEMAS[kind]).cache() for kind, rows in RECORDS.items()}


def contents(store):
    return {name: sorted(map(str, store.table(name).collect())) for name in deliveries.TABLE_KEYS}


def test_a_delivery_reads_its_own_records_only(spark, tmp_path, monkeypatch, capsys):
    status = [(1, "a", "Confirmed", at(1)), (2, "a", "Shipped", at(5)), (2, "a", "Shipped", at(5)), (3, "b", None, at(4)), (4, "b", "Confirmed", None)]
    got = {}

    def noted(store, records, number):
        records["status"].explain()
        assert re.search(rf"PartitionFilters: \[[^]]*_delivery#\d+ = {number}\)", capsys.readouterr().out)
        got[number] = sorted(r.request_id for r in records["status"].collect())
    monkeypatch.setattr(deliveries, "deliver", noted)
    deliver_by_day(Store(spark, str(tmp_path)), {"status": spark.createDataFrame(status, RECORD_SCHEMAS["status"])}, 2)
    # The record without a time comes with the first delivery, repeated ones stay.
    assert list(got.values()) == [[1, 4], [3], [2, 2]]


def test_only_rows_that_take_part_win_their_key(spark):
    rows = spark.createDataFrame([(1, "k", False), (2, "k", True), (3, "k", True), (4, None, True), (5, None, False)], "id long, key string, open boolean")
    marked = mark_first(rows, ["key"], ["id"], "id", among=F.col("open"))
    assert sorted(r.id for r in marked.where("is_first").collect()) == [2, 4] and marked.count() == 5


def test_processed_orders_load_back(spark, data_root):
    from orderpulse.plans.checkout import confirm_orders
    base = os.path.join(data_root, "sf0.001")
    stored = {r.order_id: r for r in recording.processed_order_records(spark, base).collect()}
    processed = confirm_orders(spark, base).collect()
    assert len(stored) == len(processed) > 0
    for r in processed:
        s = stored[r.order_id]
        assert (s.payments, s.payment_status, s.shipping_status) == (r.attempts, r.final_payment_status, r.shipping_status)
        assert s.order_lines > 0 and s.grand_total > 0

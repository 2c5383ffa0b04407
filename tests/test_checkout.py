import datetime as dt

from orderpulse.plans import checkout as K
from orderpulse.schemas import CHECKOUT_CHOICE, ORDER_RECORD

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

CASES = [
    # order, type, chosen method, gateway, shipping, door gateway
    ("a", "prepaid", "upi", "paid", "Delivered", "failed"),
    ("b", "prepaid", "credit card", "pending", "Delivered", "paid"),
    ("c", "prepaid", "debit card", "failed", "Shipped", "paid"),
    ("d", "pay on delivery", "cash", "failed", "Delivered", "failed"),
    ("e", "pay on delivery", "upi", "pending", "Delivered", "failed"),
    ("f", "pay on delivery", "upi", "paid", "Shipped", "paid"),
    ("g", "Prepaid", "upi", "paid", "Delivered", "paid"),
]


def frames(spark):
    choices = spark.createDataFrame([c + (T,) for c in CASES], CHECKOUT_CHOICE)
    orders = spark.createDataFrame(
        [(i, c[0], 1, [], ("$1.00", "$0.00", "$0.00", "$1.00"), T) for i, c in enumerate(CASES)],
        ORDER_RECORD)
    return choices, orders


def test_decision_table_and_collect_on_delivery(spark):
    d = {r.order_id: r for r in K.decisions(*frames(spark)).collect()}
    assert d["a"].order_status == K.STATUS_CONFIRMED and d["a"].shipping_status == "Delivered"
    assert d["b"].order_status == K.STATUS_PENDING and d["b"].shipping_status is None
    assert d["c"].order_status == K.STATUS_FAILED and not d["c"].ships
    # Pay on delivery: the first attempt carries no method, so it is pending.
    assert d["d"].first_payment_status == "pending" and d["d"].first_transaction_id is None
    assert d["d"].order_status == K.STATUS_CONFIRMED and d["d"].has_second
    assert d["d"].second_status == "paid" and d["d"].second_transaction_id is None
    assert d["e"].second_status == "failed" and d["e"].second_transaction_id is not None
    assert d["e"].order_status == K.STATUS_CONFIRMED
    assert not d["f"].has_second
    assert d["g"].order_status == K.STATUS_FAILED


def test_attempt_ids_unique_and_final_payment(spark):
    d = K.decisions(*frames(spark))
    attempts = K.all_attempts(d).collect()
    ids = [r.transaction_id for r in attempts if r.transaction_id is not None]
    assert len(ids) == len(set(ids))
    assert sorted((r.order_id, r.attempt) for r in attempts if r.attempt == 2) == [("d", 2), ("e", 2)]
    final = {r.order_id: (r.attempt, r.payment_status) for r in K.final_payments(d).collect()}
    assert final["d"] == (2, "paid") and final["e"] == (2, "failed") and final["a"] == (1, "paid")

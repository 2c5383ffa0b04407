from decimal import Decimal

from pyspark.sql import functions as F

from orderpulse.operators.fulfilment import expand_lines, fulfilled_line_groups
from orderpulse.plans.leaderboards import product_leaderboards_from_events
from tests.events import EXPECTED_HAND_CASE, EventLog, at, hand_case_log


def as_dict(df):
    return {(r.country, r.product, r.material):
            (r.total_quantity, str(r.total_amount), r.quantity_rank, r.revenue_rank)
            for r in df.collect()}


def test_hand_case_leaderboard(spark):
    got = as_dict(product_leaderboards_from_events(hand_case_log().frame(spark)))
    assert got == EXPECTED_HAND_CASE


def test_junk_messages_change_nothing(spark):
    log = hand_case_log()
    # Made-up broken messages: truncated JSON, an unknown key, a null key.
    log.add("payment", None, raw='{"orderId": "o1", "paymentSta')
    log.add("heartbeat", {"orderId": "o1", "eventTime": at()})
    log.add(None, {"orderId": "o1", "eventTime": at()})
    log.add("Order", {"orderId": "o1", "orderStatus": "Confirmed", "eventTime": at()})
    assert as_dict(product_leaderboards_from_events(log.frame(spark))) == EXPECTED_HAND_CASE


def test_repeated_payment_doubles_lines_unless_deduplicated(spark):
    log = hand_case_log()
    log.add("payment", {"orderId": "o1", "paymentStatus": "paid", "amount": "1",
                        "eventTime": at()})
    raw = log.frame(spark)
    doubled = as_dict(product_leaderboards_from_events(raw))
    assert doubled[("India", "Lamp", "Brass")][0] == 2 * 2 + 3
    assert doubled[("India", "Mug", "Clay")][0] == 10
    dedup = as_dict(product_leaderboards_from_events(raw, dedupe_messages=True))
    assert dedup == EXPECTED_HAND_CASE


def test_weighted_lines_expand_to_the_plain_join(spark):
    log = hand_case_log()
    for _ in range(3):  # three copies of one customer event and two of a payment
        log.add("customer", {"orderId": "o2", "customerId": 1000, "address": "India",
                             "eventTime": at(-15)})
    log.add("payment", {"orderId": "o2", "paymentStatus": "paid", "eventTime": at(-14)})
    log.add("payment", {"orderId": "o2", "paymentStatus": "paid", "eventTime": at(-14)})
    groups = fulfilled_line_groups(log.frame(spark))
    o2 = expand_lines(groups).where(F.col("order_id") == "o2")
    # customers: original + 3 copies = 4; payments: original + 2 = 3 -> 12 lines
    assert o2.count() == 12


def test_ties_break_by_product_then_material_nulls_first(spark):
    log = EventLog()
    log.order("t1", "India", [(None, "Oak", 1, "1.00"), ("B", "Oak", 1, "1.00"),
                              ("A", "Zinc", 1, "1.00"), ("A", None, 1, "1.00")])
    rows = product_leaderboards_from_events(log.frame(spark)).orderBy("quantity_rank").collect()
    assert [(r.product, r.material) for r in rows] == [(None, "Oak"), ("A", None), ("A", "Zinc"),
                                                       ("B", "Oak")]


def test_null_country_forms_one_group(spark):
    log = EventLog()
    log.order("n1", None, [("Lamp", "Brass", 1, "1.00")])
    log.order("n2", None, [("Lamp", "Brass", 2, "2.00")])
    rows = product_leaderboards_from_events(log.frame(spark)).collect()
    assert len(rows) == 1 and rows[0].country is None and rows[0].total_quantity == 3
    assert rows[0].total_amount == Decimal("3.00")

"""Reports over fulfilled lines and raw messages, on small hand-made tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderpulse.plans import leaderboards as L
from tests.events import EXPECTED_HAND_CASE, EventLog, at, hand_case_log


@pytest.fixture
def write_events(spark, tmp_path):
    def write(log):
        base = str(tmp_path / f"tables-{len(log.rows)}")
        log.frame(spark).write.parquet(os.path.join(base, "order_events.parquet"))
        return base
    return write


def later_order_log():
    log = hand_case_log()
    # Two days later: one more India order of Lamp/Brass.
    log.order("o9", "India", [("Lamp", "Brass", 4, "₹400.00")], order_t=2 * 24 * 60,
              pay_t=2 * 24 * 60, ship_t=2 * 24 * 60, cust_t=2 * 24 * 60)
    return log


def test_windowed_leaderboard(spark, write_events):
    base = write_events(hand_case_log())
    w = L.windowed_leaderboard(spark, base).collect()
    starts = sorted({r.window_start for r in w})
    assert len(starts) == 7 and all(r.window_end - r.window_start == dt.timedelta(days=7) for r in w)
    assert starts[-1] == dt.datetime(2026, 3, 1)
    for s in starts:
        rows = {(r.country, r.product, r.material): (r.total_quantity, str(r.total_amount),
                                                     r.quantity_rank, r.revenue_rank)
                for r in w if r.window_start == s}
        assert rows == EXPECTED_HAND_CASE


def test_daily_snapshots_accumulate(spark, write_events):
    base = write_events(later_order_log())
    snaps = L.daily_leaderboard_snapshots(spark, base).collect()
    dates = sorted({r.snapshot_date for r in snaps})
    assert dates == [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]

    def day(d):
        return {(r.country, r.product, r.material): (r.total_quantity, r.quantity_rank)
                for r in snaps if r.snapshot_date == d}
    assert day(dates[0]) == day(dates[1])
    assert day(dates[2])[("India", "Lamp", "Brass")] == (9, 1)
    final = {(r.country, r.product, r.material): (r.total_quantity, r.quantity_rank)
             for r in L.product_leaderboards(spark, base).collect()}
    assert day(dates[2]) == final


def test_top_n_is_a_filter_of_the_full_ranking(spark, write_events):
    base = write_events(later_order_log())
    full = L.product_leaderboards(spark, base)
    top = L.top_n_leaderboard(spark, base, n=1).collect()
    expect = {("quantity", r.country, r.product) for r in full.where("quantity_rank = 1").collect()}
    expect |= {("revenue", r.country, r.product) for r in full.where("revenue_rank = 1").collect()}
    assert {(r.measure, r.country, r.product) for r in top} == expect


def test_seller_and_customer_reports(spark, write_events):
    base = write_events(hand_case_log())
    sellers = L.seller_leaderboard(spark, base).collect()
    assert {(r.country, r.sold_by, r.total_quantity) for r in sellers} == {
        ("India", "Shop", 10), ("Canada", "Shop", 5)}
    cust = L.customer_revenue(spark, base).collect()
    assert {(r.country, r.orders, r.total_quantity) for r in cust} == {("India", 2, 10), ("Canada", 2, 5)}
    daily = L.daily_country_sales(spark, base).collect()
    assert {(r.sale_date, r.country, r.orders) for r in daily} == {
        (dt.date(2026, 3, 1), "India", 2), (dt.date(2026, 3, 1), "Canada", 2)}


def test_late_events_and_quarantine(spark, write_events):
    log = EventLog()
    log.add("order", {"orderId": "a", "orderStatus": "Confirmed", "eventTime": at()},
            broker_delay_minutes=30)
    log.add("order", {"orderId": "b", "orderStatus": "Confirmed", "eventTime": at()},
            broker_delay_minutes=30.5)
    # Made-up unusable messages, one per reason.
    log.add("parcel", {"orderId": "c", "eventTime": at()})
    log.add("payment", None, raw='{"orderId": "d", "eventTi')
    log.add("payment", {"orderId": "", "eventTime": at()})
    log.add("shipment", {"orderId": "e", "eventTime": None})
    log.add("customer", {"orderId": "f", "eventTime": "not a time"})
    base = write_events(log)
    late = L.late_events(spark, base).collect()
    assert [(r.order_id, r.lateness_seconds) for r in late] == [("b", 1830)]
    q = {r.offset: r.reason for r in L.event_quarantine(spark, base).collect()}
    assert q == {2: "unknown_key", 3: "malformed_json", 4: "missing_order_id",
                 5: "missing_event_time", 6: "missing_event_time"}


def test_deduplicated_totals_never_exceed_plain(spark, sf001):
    plain = {(r.country, r.product, r.material): r.total_quantity
             for r in L.product_leaderboards(spark, sf001).collect()}
    dedup = L.deduplicated_leaderboard(spark, sf001).collect()
    assert all(r.total_quantity <= plain[(r.country, r.product, r.material)] for r in dedup)
    fulfilled = L.fulfilled_lines(spark, sf001)
    assert fulfilled.agg(F.sum("quantity")).first()[0] == sum(plain.values())


def test_distributed_rank_equals_window_rank(spark):
    from orderpulse.operators.leaderboard import rank_distributed, rank_within
    rows = [(c, i, float((i * 7919) % 13)) for c in ["A", "B", None] for i in range(60)]
    rows += [("A", None, 3.0), ("B", None, 20.0)]
    df = spark.createDataFrame(rows, "country string, customer_id long, total_amount double") \
        .repartition(5)
    a = rank_within(df, ["country"], "total_amount", ["customer_id"], "rank")
    b = rank_distributed(df, ["country"], "total_amount", ["customer_id"], "rank")
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def test_results_do_not_depend_on_session_time_zone(spark, write_events):
    base = write_events(later_order_log())

    def rows(fn):
        df = fn(spark, base)
        cols = [c for c in df.columns if c != "timestamp"]
        return sorted(tuple(r[c].timestamp() if isinstance(r[c], dt.datetime) else str(r[c])
                            for c in cols) for r in df.collect())
    jobs = [L.daily_leaderboard_snapshots, L.windowed_leaderboard, L.daily_country_sales]
    before = [rows(f) for f in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = [rows(f) for f in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after

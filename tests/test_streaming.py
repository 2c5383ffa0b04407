import os
from datetime import datetime
from decimal import Decimal

from orderpulse.plans.leaderboards import product_leaderboards_from_events
from orderpulse.sources.totals import RunningTotals
from orderpulse.streaming.leaderboard_stream import run_to_end
from tests.events import EXPECTED_HAND_CASE, hand_case_log


def leaderboard_dict(df):
    return {(r.country, r.product, r.material):
            (r.total_quantity, str(r.total_amount), r.quantity_rank, r.revenue_rank)
            for r in df.collect()}


def write_split(spark, rows, folder, parts):
    """Write the event rows as ``parts`` files, in offset order."""
    from orderpulse.schemas import EVENT_ENVELOPE
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, EVENT_ENVELOPE).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{i:03d}"))


def test_stream_equals_batch_for_any_split(spark, tmp_path):
    log = hand_case_log()
    batch = leaderboard_dict(product_leaderboards_from_events(log.frame(spark)))
    assert batch == EXPECTED_HAND_CASE
    for parts in (1, 4):
        src = tmp_path / f"events-{parts}"
        write_split(spark, log.rows, str(src), parts)
        work = tmp_path / f"work-{parts}"
        got = run_to_end(spark, str(src) + "/*", str(work), files_per_trigger=1)
        assert leaderboard_dict(got) == batch


def test_restart_and_replay_do_not_double_count(spark, tmp_path):
    log = hand_case_log()
    src = tmp_path / "events"
    write_split(spark, log.rows, str(src), 2)
    work = str(tmp_path / "work")
    first = leaderboard_dict(run_to_end(spark, str(src) + "/*", work, files_per_trigger=1))
    # A restart with nothing new leaves the stored leaderboard unchanged.
    again = leaderboard_dict(run_to_end(spark, str(src) + "/*", work, files_per_trigger=1))
    assert first == again == EXPECTED_HAND_CASE


def test_totals_keep_few_folders_and_count_each_batch_once(spark, tmp_path):
    store = RunningTotals(spark, str(tmp_path), ["product"], every=3)

    def batch(n):
        return spark.createDataFrame([("Lamp", 1, Decimal(2), datetime(2026, 1, 1)), (None, n, Decimal(0), datetime(2026, 1, 1))],
                                     "product string, total_quantity long, total_amount decimal(28,2), timestamp timestamp")
    for n in range(14):
        store.add(batch(n), n)
        store.add(batch(n), n)  # a replay
        assert {r["product"]: r.total_quantity for r in store.read().collect()} == {"Lamp": n + 1, None: n * (n + 1) // 2}
        assert len(os.listdir(tmp_path / "additions")) <= 6
    # A new run finds the totals, and leaves alone what it did not write.
    again = RunningTotals(spark, str(tmp_path), ["product"], every=3)
    again.add(batch(13), 13)
    assert {r["product"]: r.total_amount for r in again.read().collect()} == {"Lamp": 28, None: 0}


def test_late_order_is_dropped_and_counted(spark, tmp_path):
    from tests.events import EventLog
    early = hand_case_log()
    later = EventLog()
    # All five inputs move on to 18:00 ...
    later.order("p1", "India", [("Lamp", "Brass", 1, "₹1.00")], order_t=360, pay_t=360,
                ship_t=360, cust_t=360, inv_t=360)
    # ... and a complete 12:00 order arrives two batches after that.
    filler = EventLog()
    filler.order("p2", "India", [("Lamp", "Brass", 1, "₹1.00")], order_t=361, pay_t=361,
                 ship_t=361, cust_t=361, inv_t=361)
    late = EventLog()
    late.order("late", "Canada", [("Chair", "Teak", 7, "$7.00")])
    src = tmp_path / "events"
    for i, log in enumerate([early, later, filler, late]):
        write_split(spark, log.rows, str(src / f"f{i}"), 1)
    work = tmp_path / "work"
    got = leaderboard_dict(run_to_end(spark, str(src) + "/*/*", str(work), files_per_trigger=1))
    assert ("Canada", "Chair", "Teak") not in got
    assert got[("India", "Lamp", "Brass")][0] == 5 + 2
    stats = spark.read.json(str(work / "stream_stats")).first()
    assert stats["rows_dropped_by_watermark"] > 0


def test_every_late_row_is_counted(spark, tmp_path):
    """Spark is told to remember two reports only; the run has many more batches."""
    from orderpulse.streaming.leaderboard_stream import late_rows
    from orderpulse.streaming.progress import reports
    from tests.events import EventLog
    lamp = [("Lamp", "Brass", 1, "₹1.00")]
    src, late = tmp_path / "events", 0
    for i in range(8):
        log = EventLog()
        if i >= 2 and i % 2 == 0:  # these orders come hours behind the others
            log.order(f"late{i}", "India", lamp)
            late += 1
        t = 360 + 10 * i
        log.order(f"o{i}", "India", lamp, order_t=t, pay_t=t, ship_t=t, cust_t=t, inv_t=t)
        write_split(spark, log.rows, str(src / f"f{i}"), 1)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        run_to_end(spark, str(src) + "/*/*", str(tmp_path / "work"), files_per_trigger=1)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    got = late_rows(reports(spark, str(tmp_path / "work" / "progress"))).groupBy("join").sum("rows_dropped").collect()
    # A late order event is dropped where payments are joined, beside the payment itself.
    assert dict(map(tuple, got)) == {"payment": 2 * late, "shipment": late, "customer": late, "inventory": late}


def test_replay_groups_have_equally_many_files_in_broker_order(spark, tmp_path, monkeypatch):
    """Many tasks write and read a group, and a group of two events has as many files as the others."""
    from datetime import timedelta
    from orderpulse.schemas import EVENT_ENVELOPE
    from orderpulse.streaming import leaderboard_stream
    monkeypatch.setattr(leaderboard_stream, "EVENTS_PER_FILE", 10)
    start = datetime(2026, 1, 1)
    minutes = [*range(60), 70, 71, *range(120, 180)]
    events = spark.createDataFrame([("order", "{}", "t", 0, m, start + timedelta(minutes=m)) for m in reversed(minutes)], EVENT_ENVELOPE)
    files = leaderboard_stream.replay_files(events, str(tmp_path / "events"), 3)
    assert files == 5
    seen = []
    query = (spark.readStream.schema(EVENT_ENVELOPE).option("maxFilesPerTrigger", files).parquet(str(tmp_path / "events") + "/*")
             .writeStream.foreachBatch(lambda batch, _: seen.append(sorted(r.offset for r in batch.collect())))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert seen == [minutes[:60], [70, 71], minutes[62:]]


def test_join_state_has_no_more_partitions_than_asked(spark, tmp_path):
    write_split(spark, hand_case_log().rows, str(tmp_path / "events"), 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = run_to_end(spark, str(tmp_path / "events") + "/*", str(tmp_path / "work"), partitions=2)
    assert leaderboard_dict(got) == EXPECTED_HAND_CASE
    assert {p for p in os.listdir(tmp_path / "work" / "checkpoint" / "state" / "0") if p.isdigit()} == {"0", "1"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_windowed_leaderboard_from_stream_days(spark, tmp_path):
    from orderpulse.plans.leaderboards import windowed_leaderboard
    from orderpulse.streaming.leaderboard_stream import DAY_KEY, windowed_from_daily
    log = hand_case_log()
    log.order("o9", "India", [("Lamp", "Brass", 4, "₹400.00")], order_t=2 * 24 * 60,
              pay_t=2 * 24 * 60, ship_t=2 * 24 * 60, cust_t=2 * 24 * 60, inv_t=2 * 24 * 60)
    src = tmp_path / "events"
    write_split(spark, log.rows, str(src), 3)
    work = tmp_path / "work"
    run_to_end(spark, str(src) + "/*", str(work), files_per_trigger=1, keep_days=True)
    daily = RunningTotals(spark, str(work / "daily"), DAY_KEY).read()
    streamed = sorted(windowed_from_daily(daily).collect(), key=repr)
    base = tmp_path / "tables"
    log.frame(spark).write.parquet(str(base / "order_events.parquet"))
    batch = sorted(windowed_leaderboard(spark, str(base)).collect(), key=repr)
    assert streamed == batch


def test_one_stream_per_kind_equals_one_mixed_stream(spark, tmp_path):
    from orderpulse.schemas import EVENT_ENVELOPE
    from orderpulse.streaming.leaderboard_stream import ranked_snapshot, start
    log = hand_case_log()
    by_kind = {}
    for row in log.rows:
        by_kind.setdefault(row[0], []).append(row)
    streams = {}
    for kind, rows in by_kind.items():
        folder = tmp_path / "topics" / kind
        write_split(spark, rows, str(folder), 1)
        streams[kind] = spark.readStream.schema(EVENT_ENVELOPE).parquet(str(folder) + "/*")
    root = str(tmp_path / "snapshots")
    q = start(spark, streams, str(tmp_path / "ckpt"), root)
    q.awaitTermination()
    stored = RunningTotals(spark, root, ["country", "product", "material"]).read()
    assert leaderboard_dict(ranked_snapshot(stored)) == EXPECTED_HAND_CASE


def test_order_table_is_the_same_for_any_split_and_restart(spark, tmp_path):
    from orderpulse.streaming.order_table import keep_orders, stored_orders
    log = hand_case_log()
    log.add("order", {"orderId": "o1", "orderStatus": "old", "eventTime": "2026-02-01T00:00:00Z"})  # late, but older
    log.add("payment", {"orderId": "o1", "paymentStatus": "refunded", "eventTime": "2026-03-05T00:00:00Z"})
    log.add("payment", None, raw='{"orderId": "o1", "paymentSta')
    results = []
    for parts in (1, 5):
        src, work = tmp_path / f"e{parts}", str(tmp_path / f"w{parts}")
        write_split(spark, log.rows[:20], str(src / "a"), parts)
        keep_orders(spark, str(src) + "/*/*", work, files_per_trigger=1).awaitTermination()
        write_split(spark, log.rows[15:], str(src / "b"), 1)  # a restart, with messages sent again
        keep_orders(spark, str(src) + "/*/*", work, files_per_trigger=1).awaitTermination()
        results.append(sorted(map(tuple, stored_orders(spark, work).collect())))
        assert [r.reason for r in spark.read.parquet(f"{work}/unusable").collect()] == ["malformed_json"]
    assert results[0] == results[1] and len(results[0]) == 8
    first = results[0][0]
    assert first[:3] == ("o1", 1000, "India") and first[3:9] == (2, "Confirmed", None, "refunded", "Delivered", 5)

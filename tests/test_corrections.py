"""Corrections of the stored leaderboards, against the batch reports and a plain replay."""

from collections import defaultdict

from orderpulse.operators.leaderboard import PRODUCT_KEY
from orderpulse.plans.corrections import correct_leaderboard, correction_steps, late_lines_by_day
from orderpulse.plans.insights import late_order_sales
from orderpulse.plans.leaderboards import events, product_leaderboards
from tests.events import EventLog


def by_group(df, *columns):
    return {tuple(r[c] for c in PRODUCT_KEY): tuple(r[c] for c in columns) for r in df.collect()}


def test_corrections_end_at_the_full_history(spark, sf001, tmp_path):
    start, late, corrected = correct_leaderboard(events(spark, sf001), str(tmp_path))
    assert by_group(corrected, "total_quantity", "total_amount") == by_group(
        product_leaderboards(spark, sf001), "total_quantity", "total_amount")
    summed = late.groupBy(*PRODUCT_KEY).agg({"late_lines": "sum", "late_quantity": "sum", "late_amount": "sum"})
    assert by_group(summed, "sum(late_lines)", "sum(late_quantity)", "sum(late_amount)") == by_group(
        late_order_sales(spark, sf001), "late_lines", "late_quantity", "late_amount")

    # One correction after the other, and every rank by counting the groups above.
    totals = {k: list(v) for k, v in by_group(start, "total_quantity", "total_amount").items()}
    days = defaultdict(list)
    for r in late.collect():
        days[r.correction_date].append(r)
    order = lambda k, i: (-totals[k][i], *[(x is not None, x or "") for x in k[1:]])
    want = set()
    for day in sorted(days):
        for r in days[day]:
            group = totals.setdefault((r.country, r["product"], r.material), [0, 0])
            group[0] += r.late_quantity
            group[1] += r.late_amount
        for r in days[day]:
            k = (r.country, r["product"], r.material)
            ranks = [1 + sum(o[0] == k[0] and order(o, i) < order(k, i) for o in totals) for i in (0, 1)]
            want.add((day, *k, r.late_quantity, r.late_amount, *totals[k], *ranks))
    assert {tuple(r) for r in correction_steps(start, late).collect()} == want


def test_lines_multiply_and_take_the_latest_arrival(spark):
    log = EventLog()
    log.order("late", "India", [("Lamp", "Oak", 2, "20")])
    log.order("far", "India", [("Desk", "Oak", 1, "10")], inv_t=61)
    log.order("prompt", "India", [("Mug", "Clay", 1, "10")], inv_t=59)
    log.rows.append((*log.rows[3][:4], 99, log.rows[3][5].replace(day=3)))  # the first order's payment once more, two days later
    got = late_lines_by_day(log.frame(spark)).collect()
    assert {(r.correction_date.day, r["product"], r.late_lines, r.late_quantity) for r in got} == {(3, "Lamp", 1, 2), (1, "Desk", 1, 1)}

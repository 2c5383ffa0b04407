from decimal import Decimal

from orderpulse.plans.orders import summarize


def priced(spark, lines):
    rows = []
    for oid, pos, qty, price, tax, disc in lines:
        total = Decimal(qty) * Decimal(price)
        rows.append((oid, pos, True, total, total * Decimal(tax), total * Decimal(disc)))
    return spark.createDataFrame(
        rows, "order_id string, position int, priced boolean, line_total decimal(18,2), "
              "line_tax decimal(22,4), line_discount decimal(22,4)")


def totals(df):
    return {r.order_id: (str(r.items_subtotal), str(r.tax), str(r.discount), str(r.grand_total))
            for r in df.collect()}


def test_rounding_rules_agree(spark):
    items = priced(spark, [("a", 0, 2, "100.00", "0.12", "0.05"), ("a", 1, 3, "19.99", "0.08", "0.15")])
    expect = {"a": ("259.97", "28.80", "19.00", "269.77")}
    assert totals(summarize(items, "line")) == expect
    assert totals(summarize(items, "order")) == expect


def test_rounding_rules_differ(spark):
    items = priced(spark, [("b", 0, 1, "10.05", "0.10", "0"), ("b", 1, 1, "20.05", "0.10", "0")])
    assert totals(summarize(items, "line")) == {"b": ("30.10", "3.02", "0.00", "33.12")}
    assert totals(summarize(items, "order")) == {"b": ("30.10", "3.01", "0.00", "33.11")}


def test_half_cent_rounds_up(spark):
    items = priced(spark, [("c", 0, 1, "16.70", "0.15", "0")])
    assert totals(summarize(items, "line"))["c"][1] == "2.51"


def test_unpriced_items_counted(spark):
    df = spark.createDataFrame(
        [("d", 0, True, Decimal("5.00"), Decimal("0.5000"), Decimal("0")),
         ("d", 1, False, None, None, None), ("e", 0, False, None, None, None)],
        "order_id string, position int, priced boolean, line_total decimal(18,2), "
        "line_tax decimal(22,4), line_discount decimal(22,4)")
    rows = {r.order_id: r.unpriced_items for r in summarize(df, "line").collect()}
    assert rows == {"d": 1}

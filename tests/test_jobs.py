import os

import pyarrow.parquet as pq

from orderpulse.jobs import run_load


def table_sizes(out):
    sizes = {}
    for group in ("catalog", "profiles", "orders", "payments", "shipments"):
        for table in sorted(os.listdir(os.path.join(out, group))):
            sizes[f"{group}/{table}"] = pq.read_table(os.path.join(out, group, table)).num_rows
    return sizes


def test_load_rerun_adds_nothing(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "warehouse")
    run_load(spark, base, out)
    first = table_sizes(out)
    run_load(spark, base, out)
    assert table_sizes(out) == first
    assert first["profiles/customer_bio"] > 0 and first["orders/customer_order"] > 0


def test_a_stored_payment_is_not_stored_again(spark):
    from datetime import datetime
    from orderpulse.plans.payments import load_payments
    when = datetime(2026, 1, 1)
    columns = ("request_id long, transactionId string, orderId string, paymentType string, paymentMethod string, "
               "amount string, paymentStatus string, processedAt timestamp, createdAt timestamp")
    # Payments made up for the test; the second delivery repeats the first one's transaction.
    delivery = lambda *ids: spark.createDataFrame(
        [(i, transaction, "o", "prepaid", None, "1.00", "paid", when, when) for i, transaction in ids], columns)
    orders = spark.createDataFrame([("o",)], "order_id string")
    first = load_payments(delivery((1, "t"), (2, None)), orders)["payment_transaction"]
    second = load_payments(delivery((3, "t"), (4, None), (5, "u")), orders, first)["payment_transaction"]
    assert second.columns == first.columns
    assert sorted(r.request_id for r in second.collect()) == [4, 5]

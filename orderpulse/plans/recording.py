"""Recording what order processing produces.

Processing an order ends in requests to three services: the order, its payment
attempts, and the first carrier record of a shipped order.  They are written in
the shape in which those services' loads read them, with ids that a rerun gives
again, so that each request is loaded once.  Ids made here are negative; those of
requests from outside are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.plans import checkout, orders
from orderpulse.plans.deliveries import Store, deliver, raw_records
from orderpulse.session import scratch_path


def order_service_requests(docs: DataFrame, order_records: DataFrame) -> DataFrame:
    """Documents narrowed to what the order load reads; the id is that of the order's own record."""
    items = F.transform("items", lambda x: F.struct(x["id"].alias("id"), x["quantity"].alias("quantity"),
                                                     x["total_price"].alias("totalPrice")))
    sent = orders.baskets(order_records, []).select("order_id", "request_id", "created_at")
    return docs.join(sent, "order_id").select("request_id", "order_id", "customer_id", items.alias("items"),
                                              "order_summary", "created_at")


def payment_service_requests(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Both payment attempts of each requested order, numbered after its request."""
    attempts = checkout.all_attempts(decisions).join(requests.select("order_id", "request_id"), "order_id")
    return attempts.select(
        (-2 * F.col("request_id") - F.col("attempt")).alias("request_id"), F.col("created_at").alias("createdAt"),
        F.col("transaction_id").alias("transactionId"), F.col("order_id").alias("orderId"),
        F.col("payment_type").alias("paymentType"), F.col("payment_method").alias("paymentMethod"), "amount",
        F.col("payment_status").alias("paymentStatus"), F.col("created_at").alias("processedAt"))


def carrier_records(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """The first carrier record of each shipped order, with a tracker id of its own."""
    return docs.where("shipping is not null").join(requests.select("order_id", "request_id"), "order_id").select(
        (-F.col("request_id") - 1).alias("request_id"), F.col("decided_at").alias("created_at"),
        checkout.new_id("tracker", F.col("order_id")).alias("trackerId"), F.col("order_id").alias("orderId"),
        F.struct(F.col("shipping.name").alias("name"), F.col("shipping.mobile").alias("mobileNumber"),
                 F.col("shipping.address").alias("address")).alias("deliveryTo"),
        F.col("shipping.shipping_status").alias("status"), F.col("decided_at").alias("updated_at"))


def write_requests(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Process all checkouts; write the order documents, and the requests of each service,
    below the new folder ``out``.  Returns the written requests by the kind of load that reads them."""
    choices, records, customers, offers = checkout.inputs(spark, base)

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")
    docs = write(checkout.documents(choices, records, customers, offers), "documents")
    sent = write(order_service_requests(docs, records), "order_requests")
    paid = payment_service_requests(checkout.decisions(choices, records), sent)
    return {"order": sent, "payment": write(paid, "payment_requests"),
            "shipment": write(carrier_records(docs, sent), "shipment_requests")}


def recorded_orders(store: Store, order_ids: DataFrame) -> DataFrame:
    """What the stored tables hold of each order: lines, total, payments and shipping."""
    def stored(name: str, kind: str) -> DataFrame:
        return store.table(f"{kind}/{name}")
    lines = stored("order_products", "orders").groupBy("order_id").agg(F.count(F.lit(1)).alias("order_lines"))
    totals = stored("order_summary", "orders").select("order_id", "grand_total")
    paid = stored("payment_transaction", "payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.max_by("payment_status", F.struct("processed_at", "request_id")).alias("payment_status"))
    shipped = stored("shipment_status", "shipments").join(stored("shipment_tracker", "shipments").select("tracker_id", "order_id"),
                                                          "tracker_id")
    shipped = shipped.groupBy("order_id").agg(F.max_by("status", F.struct("updated_at", "tracker_id")).alias("shipping_status"))
    out = order_ids.select("order_id")
    for part in (lines, totals, paid, shipped):
        out = out.join(part, "order_id", "left")
    return out.select("order_id", F.coalesce("order_lines", F.lit(0)).alias("order_lines"), "grand_total",
                      F.coalesce("payments", F.lit(0)).alias("payments"), "payment_status", "shipping_status")


def processed_order_records(spark: SparkSession, base: str) -> DataFrame:
    """Process all checkouts, load the requests that this writes into tables that hold
    customers and offers, and read back what is stored of each processed order."""
    root = scratch_path(spark, "processed-orders")
    store, records = Store(spark, f"{root}/tables"), raw_records(spark, base)
    deliver(store, {source: records[source] for source in ("catalog", "profile")}, 0)
    deliver(store, write_requests(spark, base, root), 1)
    return recorded_orders(store, spark.read.parquet(f"{root}/documents"))

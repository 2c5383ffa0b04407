"""Order processing: pay, decide the order status, ship, collect on delivery,
assemble the order document and publish five events per order.

The choices the customer and outside services make (payment type and
method, gateway outcomes, carrier status) are inputs: the ``checkout_choices``
table.  The rules applied to them are fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.plans import catalog as cat
from orderpulse.plans.leaderboards import product_leaderboards_from_events
from orderpulse.plans import orders as ords
from orderpulse.plans import profiles as prof
from orderpulse.sources.tables import read_table

PREPAID = "prepaid"
ON_DELIVERY = "pay on delivery"
CASH = "cash"
CONFIRMED = "Confirmed"
DELIVERED = "Delivered"
# Order status texts of the decision table, exactly as the service writes them.
STATUS_CONFIRMED = "Confirmed"
STATUS_PENDING = "Payment on processing. Your order has been pending. Please wait"
STATUS_FAILED = "Payment failed. Your order has been cancelled. Please try again."

EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def checkout_choices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "checkout_choices")


def new_id(kind: str, *parts: Column) -> Column:
    """A stable id for a generated record: the same inputs always give the
    same id, so a rerun writes identical documents."""
    h = F.md5(F.concat_ws(":", F.lit(kind), *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def settle(payment_type: Column, method: Column, gateway: Column, order_id: Column,
           attempt: int) -> tuple[Column, Column]:
    """(payment_status, transaction_id) of a payment request."""
    cod = payment_type == ON_DELIVERY
    fixed = cod & (method.isNull() | (method == CASH))
    status = (F.when(cod & (method == CASH), F.lit("paid"))
              .when(cod & method.isNull(), F.lit("pending")).otherwise(gateway))
    txn = F.when(~F.coalesce(fixed, F.lit(False)), new_id("transaction", order_id, F.lit(attempt)))
    return status, txn


def settled_choices(choices: DataFrame, order_records: DataFrame) -> DataFrame:
    """Each checkout with its first payment request and that request's result."""
    amount = ords.baskets(order_records, [F.col("order_summary.grandTotal").alias("amount")]).select("order_id", "amount")
    j = choices.join(amount, "order_id", "left").withColumn("chosen_method", F.col("payment_method")) \
        .withColumn("payment_method", F.when(F.col("payment_type") == PREPAID, F.col("payment_method")))
    status, txn = settle(F.col("payment_type"), F.col("payment_method"), F.col("gateway_status"),
                         F.col("order_id"), 1)
    return j.withColumn("payment_status", status).withColumn("transaction_id", txn)


def payment_requests_from(choices: DataFrame, order_records: DataFrame) -> DataFrame:
    return settled_choices(choices, order_records).select(
        "order_id", "payment_type", "payment_method", "amount", F.col("decided_at").alias("created_at"))


def first_attempts(choices: DataFrame, order_records: DataFrame) -> DataFrame:
    return settled_choices(choices, order_records).select(
        "order_id", "payment_type", "payment_method", "amount", "payment_status", "transaction_id",
        F.col("decided_at").alias("processed_at"))


def order_status_of(payment_type: Column, first_status: Column) -> Column:
    return (F.when((payment_type == PREPAID) & (first_status == "paid"), F.lit(STATUS_CONFIRMED))
            .when((payment_type == PREPAID) & (first_status == "pending"), F.lit(STATUS_PENDING))
            .when((payment_type == ON_DELIVERY) & (first_status == "pending"), F.lit(STATUS_CONFIRMED))
            .otherwise(F.lit(STATUS_FAILED)))


def decisions(choices: DataFrame, order_records: DataFrame) -> DataFrame:
    """One row per checkout: first attempt, order status, gated shipping, and
    the collect-on-delivery attempt where one is made."""
    j = settled_choices(choices, order_records)
    status = order_status_of(F.col("payment_type"), F.col("payment_status"))
    j = j.withColumn("order_status", status)
    ships = F.col("order_status") == CONFIRMED
    j = j.withColumn("ships", ships).withColumn(
        "gated_shipping_status", F.when(ships, F.col("shipping_status")))
    second = ((F.col("payment_type") == ON_DELIVERY) & ships
              & (F.col("gated_shipping_status") == DELIVERED))
    s2_status, s2_txn = settle(F.col("payment_type"), F.col("chosen_method"),
                               F.col("delivery_gateway_status"), F.col("order_id"), 2)
    return j.select(
        "order_id", "payment_type", "payment_method", "amount",
        F.col("payment_status").alias("first_payment_status"),
        F.col("transaction_id").alias("first_transaction_id"), "decided_at", "order_status",
        "ships", F.col("gated_shipping_status").alias("shipping_status"),
        F.coalesce(second, F.lit(False)).alias("has_second"),
        F.col("chosen_method").alias("second_method"),
        s2_status.alias("second_status"), s2_txn.alias("second_transaction_id"))


def final_payments(d: DataFrame) -> DataFrame:
    two = F.col("has_second")
    return d.select(
        "order_id", F.when(two, 2).otherwise(1).cast("int").alias("attempt"),
        F.when(two, F.col("second_method")).otherwise(F.col("payment_method")).alias("payment_method"),
        F.when(two, F.col("second_status")).otherwise(F.col("first_payment_status")).alias("payment_status"),
        F.when(two, F.col("second_transaction_id")).otherwise(F.col("first_transaction_id")).alias("transaction_id"),
        "order_status", "payment_type", "amount", "first_payment_status", "shipping_status", "decided_at")


def all_attempts(d: DataFrame) -> DataFrame:
    """Every payment attempt as the payment service records it."""
    first = d.select("order_id", F.lit(1).alias("attempt"), "payment_type", "payment_method",
                     "amount", F.col("first_payment_status").alias("payment_status"),
                     F.col("first_transaction_id").alias("transaction_id"),
                     F.col("decided_at").alias("created_at"))
    second = d.where("has_second").select(
        "order_id", F.lit(2).alias("attempt"), "payment_type",
        F.col("second_method").alias("payment_method"), "amount",
        F.col("second_status").alias("payment_status"),
        F.col("second_transaction_id").alias("transaction_id"),
        (F.col("decided_at") + F.expr("INTERVAL 1 SECOND")).alias("created_at"))
    return first.unionByName(second).withColumn("attempt", F.col("attempt").cast("int"))


def shipment_requests_from(d: DataFrame, order_records: DataFrame, profiles: DataFrame) -> DataFrame:
    customer = ords.baskets(order_records).select("order_id", "customer_id")
    directory = prof.directory_from_records(profiles)
    j = (d.where(F.col("order_status") == CONFIRMED).select("order_id", "decided_at")
         .join(customer, "order_id").join(directory, "customer_id"))
    return j.select("order_id", F.col("customer_name").alias("delivery_name"),
                    F.col("mobile_number").alias("delivery_mobile"),
                    F.col("full_address").alias("delivery_address"),
                    F.col("decided_at").alias("created_at"))


def documents(choices: DataFrame, order_records: DataFrame, profiles: DataFrame,
              catalog_records: DataFrame) -> DataFrame:
    """The nested order document of each built order."""
    built = ords.built_orders(order_records, profiles, catalog_records)
    final = final_payments(decisions(choices, order_records)).select(
        "order_id", "order_status", "shipping_status", "decided_at", "attempt", "transaction_id", F.struct(
            "payment_type", "payment_method", "amount", "payment_status",
            F.col("transaction_id").isNotNull().alias("has_transaction_id")).alias("payment"))
    directory = prof.directory_from_records(profiles).select(
        "customer_id", F.struct(F.col("customer_id").alias("id"), F.col("customer_name").alias("name"),
                                F.col("mobile_number").alias("mobile"),
                                F.col("email_id").alias("email"), "country",
                                "full_address").alias("customer"))
    customers = ords.order_customers(order_records, directory)
    j = built.join(customers, "order_id", "left").join(final, "order_id", "left")
    shipping = F.when(F.col("order_status") == CONFIRMED, F.struct(
        F.col("customer.name").alias("name"), F.col("customer.mobile").alias("mobile"),
        F.col("customer.full_address").alias("address"), F.col("shipping_status").alias("shipping_status")))
    return j.select("order_id", "customer", "items", "order_summary", "order_status", "payment",
                    shipping.alias("shipping"), "customer_id", "transaction_id", "decided_at", "attempt")


def document_events() -> Column:
    """The (key, value) events of a document, all stamped with the order's
    decision time; null fields are written as null."""
    opts = {"ignoreNullFields": "false", "timestampFormat": EVENT_TIME_FORMAT, "timeZone": "UTC"}
    t = F.col("decided_at").alias("eventTime")
    oid = F.col("order_id").alias("orderId")
    shipped = F.col("shipping").isNotNull()
    customer = F.struct(oid, F.col("customer_id").alias("customerId"),
                        F.col("customer.name").alias("name"),
                        F.col("customer.mobile").alias("mobileNumber"),
                        F.col("customer.email").alias("emailId"),
                        F.col("customer.country").alias("address"), t)
    inventory = F.struct(oid, F.transform("items", lambda x: F.struct(
        x["id"].alias("id"), x["product"].alias("product"), x["material"].alias("material"),
        x["sold_by"].alias("soldBy"), x["quantity"].alias("quantity"),
        x["total_price"].alias("totalPrice"), x["tax"].alias("tax"),
        x["discount"].alias("discount"))).alias("itemsOrdered"), t)
    order = F.struct(oid, F.col("order_status").alias("orderStatus"),
                     F.col("order_summary").alias("orderSummary"),
                     F.col("decided_at").alias("created_at"), t)
    payment = F.struct(oid, F.col("transaction_id").alias("transactionId"),
                       F.col("payment.payment_type").alias("paymentType"),
                       F.col("payment.payment_method").alias("paymentMethod"),
                       F.col("payment.amount").alias("amount"),
                       F.col("payment.payment_status").alias("paymentStatus"),
                       F.col("decided_at").alias("processedAt"), t)
    shipment = F.struct(
        oid, F.when(shipped, new_id("tracker", F.col("order_id"))).alias("trackerId"),
        F.when(shipped, F.struct(F.col("shipping.name").alias("name"),
                                 F.col("shipping.mobile").alias("mobileNumber"),
                                 F.col("shipping.address").alias("address"))).alias("deliveryTo"),
        F.col("shipping.shipping_status").alias("shippingStatus"),
        F.when(shipped, F.col("decided_at")).alias("updated_at"), t)
    return F.array(*[F.struct(F.lit(k).alias("key"), F.to_json(v, opts).alias("value"))
                     for k, v in [("customer", customer), ("inventory", inventory), ("order", order),
                                  ("payment", payment), ("shipment", shipment)]])


def fan_out(docs: DataFrame) -> DataFrame:
    """Five keyed JSON events per document."""
    return docs.select("order_id", F.inline(document_events())).select(
        "order_id", F.concat(F.col("key"), F.lit("_created")).alias("topic"), "key", "value")


def inputs(spark: SparkSession, base: str):
    return (checkout_choices(spark, base), ords.order_records(spark, base),
            prof.profile_records(spark, base), cat.catalog_records(spark, base))


# Jobs ---------------------------------------------------------------------------

def payment_requests(spark: SparkSession, base: str) -> DataFrame:
    """First payment request of each checkout."""
    ch, o, _, _ = inputs(spark, base)
    return payment_requests_from(ch, o)


def settle_payments(spark: SparkSession, base: str) -> DataFrame:
    """Settled first payment attempts."""
    ch, o, _, _ = inputs(spark, base)
    return first_attempts(ch, o)


def derive_order_status(spark: SparkSession, base: str) -> DataFrame:
    """Order status from payment type and first outcome."""
    ch, o, _, _ = inputs(spark, base)
    return decisions(ch, o).select("order_id", "payment_type", "first_payment_status", "order_status")


def gate_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Shipping details kept only for confirmed orders."""
    ch, o, _, _ = inputs(spark, base)
    return decisions(ch, o).select("order_id", "order_status", "ships", "shipping_status")


def collect_on_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Final payment of each order, including cash-on-delivery attempts."""
    ch, o, _, _ = inputs(spark, base)
    f = final_payments(decisions(ch, o))
    return f.select("order_id", "attempt", "payment_method", "payment_status",
                    F.col("transaction_id").isNotNull().alias("has_transaction_id"), "order_status")


def process_payments(spark: SparkSession, base: str) -> DataFrame:
    """Every payment attempt as recorded."""
    ch, o, _, _ = inputs(spark, base)
    return all_attempts(decisions(ch, o))


def shipment_requests(spark: SparkSession, base: str) -> DataFrame:
    """Shipment requests of confirmed orders."""
    ch, o, p, _ = inputs(spark, base)
    return shipment_requests_from(decisions(ch, o), o, p)


def order_documents(spark: SparkSession, base: str) -> DataFrame:
    """The nested order document of each built order."""
    docs = documents(*inputs(spark, base))
    return docs.select("order_id", "customer", "items", "order_summary", "order_status", "payment",
                       "shipping")


def fan_out_events(spark: SparkSession, base: str) -> DataFrame:
    """Five keyed JSON events per order document."""
    return fan_out(documents(*inputs(spark, base)))


def confirm_orders(spark: SparkSession, base: str) -> DataFrame:
    """Processes every built order end to end and reports its outcome."""
    return documents(*inputs(spark, base)).select(
        "order_id", "order_status", F.col("payment.payment_status").alias("final_payment_status"),
        F.col("shipping.shipping_status").alias("shipping_status"), F.coalesce("attempt", F.lit(1)).alias("attempts"),
        F.size(document_events()).alias("events"))


def leaderboard_from_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Processed orders fed to the leaderboard job as events."""
    ev = fan_out(documents(*inputs(spark, base))).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    return product_leaderboards_from_events(ev)


def fulfilment_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Order counts per payment and delivery path."""
    ch, o, _, _ = inputs(spark, base)
    f = final_payments(decisions(ch, o))
    keys = ["payment_type", "first_payment_status", "order_status", "shipping_status",
            "final_payment_status"]
    g = f.withColumnRenamed("payment_status", "final_payment_status").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"))
    # Every order of the funnel is one checkout row, so the total is that
    # table's row count, supplied as a scalar subquery.
    total = ch.agg(F.count(F.lit(1))).scalar()
    fulfilled = ((F.col("order_status") == CONFIRMED) & (F.col("shipping_status") == DELIVERED)
                 & (F.col("final_payment_status") == "paid"))
    return g.select(*keys, F.coalesce(fulfilled, F.lit(False)).alias("fulfilled"), "orders",
                    (F.col("orders") / total).cast("double").alias("share"))

"""Events of stored orders that never reached the stream, or arrived unreadable,
rebuilt from the stored records so that they can be published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.events import any_kind_fields, unusable_reason
from orderpulse.operators.first_wins import first_per_key
from orderpulse.plans import catalog, orders, payments, profiles, shipments
from orderpulse.plans.checkout import EVENT_TIME_FORMAT
from orderpulse.plans.leaderboards import events
from orderpulse.schemas import EVENT_KINDS
from orderpulse.session import scratch_path
from orderpulse.sources.broker import write_event_files
from orderpulse.sources.sinks import read_stored, written
from orderpulse.sources.tables import read_table


def received(raw: DataFrame) -> DataFrame:
    """Per order: which kinds of usable events arrived, when its first order event
    happened, and when the first and last event of its customer, payment or shipment did."""
    usable = any_kind_fields(raw).where(unusable_reason().isNull())
    time, around = F.unix_micros("event_time"), F.col("key").isin("customer", "payment", "shipment")
    return usable.groupBy("order_id").agg(
        *[F.max(F.col("key") == kind).alias(f"has_{kind}") for kind in EVENT_KINDS],
        F.min(F.when(F.col("key") == "order", time)).alias("ordered"),
        F.min(F.when(around, time)).alias("earliest"), F.max(F.when(around, time)).alias("latest"))


def _lacks(kind: str) -> Column:
    return ~F.coalesce(f"has_{kind}", F.lit(False))


def incomplete_orders(loaded: DataFrame, raw: DataFrame) -> DataFrame:
    """Loaded orders that lack an event, with ``event_time``: the time of their order
    event, else the middle of their other events, else the time they were placed."""
    middle = F.shiftright(F.col("earliest") + F.col("latest"), 1)
    lacking = F.greatest(*[_lacks(kind) for kind in EVENT_KINDS])
    return loaded.where("order_id != ''").join(received(raw), "order_id", "left").where(lacking) \
        .withColumn("event_time", F.coalesce(F.timestamp_micros(F.coalesce("ordered", middle)), "created_at"))


def named_items(incomplete: DataFrame, catalog_records: DataFrame) -> DataFrame:
    """The items of every order that lacks its inventory event, with the names of their offers."""
    # Written, so that the join can split the orders of a popular offer.
    names = written(catalog.terms_by_offer_id(catalog_records).select(
        "offer_id", "product_name", "material_name", "seller_name"), "offer-names")
    items = incomplete.where(_lacks("inventory")).select("order_id", F.posexplode("items").alias("at", "it"))
    item = F.struct(F.col("it.id"), F.col("product_name").alias("product"), F.col("material_name").alias("material"),
                    F.col("seller_name").alias("soldBy"), F.col("it.quantity"), F.col("it.totalPrice"))
    in_order = F.array_sort(F.collect_list(F.struct("at", item.alias("item"))))
    return items.join(names, F.col("it.id") == F.col("offer_id"), "left").groupBy("order_id") \
        .agg(F.transform(in_order, lambda x: x["item"]).alias("named"))


def last_records(records: DataFrame, outcomes: DataFrame, time: str, name: str) -> DataFrame:
    """Each order's loaded record with the latest ``time``, as the struct column ``name``."""
    loaded = records.join(outcomes.where("outcome = 'loaded'").select("request_id"), "request_id", "left_semi")
    return loaded.groupBy(F.col("orderId").alias("order_id")).agg(
        F.max_by(F.struct(*records.columns), F.struct(time, "request_id")).alias(name))


def _event(kind: str, *fields: Column) -> Column:
    """The event if the order lacks it, else null; fields without a value are written as null."""
    options = {"ignoreNullFields": "false", "timestampFormat": EVENT_TIME_FORMAT, "timeZone": "UTC"}
    value = F.struct(F.col("order_id").alias("orderId"), *fields, F.col("event_time").alias("eventTime"))
    return F.when(_lacks(kind), F.struct(F.lit(kind).alias("key"), F.to_json(value, options).alias("value")))


def missing_events(raw: DataFrame, order_records: DataFrame, profile_records: DataFrame, catalog_records: DataFrame,
                   payment_records: DataFrame, shipment_records: DataFrame, status_records: DataFrame) -> DataFrame:
    """One row per event that a loaded order lacks in ``raw``: order_id, key, topic,
    event_time and value, the event as JSON text.

    Fields are taken as they were sent: items, summary and time from the order's
    first valid record, payment and shipment from the latest loaded one.  What no
    record says is null.
    """
    loaded = written(orders.loaded_orders(order_records, profile_records), "loaded-orders")
    incomplete = written(incomplete_orders(loaded, raw), "incomplete-orders")
    customers = written(first_per_key(profiles.accepted_records(profile_records).select(
        "customer_id", "customer_name", "mobile_number", "email_id", "country", *profiles.ARRIVAL),
        ["customer_id"], profiles.ARRIVAL).drop(*profiles.ARRIVAL), "customers")
    status = orders.latest_status(orders.status_history(status_records, incomplete)).select("order_id", "order_status")
    paid = last_records(payment_records, payments.payment_outcomes(payment_records, incomplete), "processedAt", "paid")
    # A tracker belongs to the order that named it first, so all orders count here.
    sent = last_records(shipment_records, shipments.shipment_outcomes(shipment_records, loaded), "updated_at", "sent")
    known = incomplete.join(customers, "customer_id", "left")
    for facts in (named_items(incomplete, catalog_records), status, paid, sent):
        known = known.join(facts, "order_id", "left")
    found = F.array(
        _event("customer", F.col("customer_id").alias("customerId"), F.col("customer_name").alias("name"),
               F.col("mobile_number").alias("mobileNumber"), F.col("email_id").alias("emailId"), F.col("country").alias("address")),
        _event("inventory", F.coalesce("named", F.array()).alias("itemsOrdered")),
        _event("order", F.col("order_status").alias("orderStatus"), F.col("order_summary").alias("orderSummary"), F.col("created_at")),
        _event("payment", *[F.col(f"paid.{c}") for c in
                            ("transactionId", "paymentType", "paymentMethod", "amount", "paymentStatus", "processedAt")]),
        _event("shipment", F.col("sent.trackerId"), F.col("sent.deliveryTo"), F.col("sent.status").alias("shippingStatus"),
               F.col("sent.updated_at")))
    return known.select("order_id", "event_time", F.inline(F.array_compact(found))).select(
        "order_id", "key", F.concat("key", F.lit("_created")).alias("topic"), "event_time", "value")


def publish_missing_events(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write the missing events of all loaded orders to ``path``, one folder per
    topic, and return them.  Events that an earlier run wrote there count as
    received, so a second run writes nothing."""
    raw, earlier = events(spark, base), read_stored(spark, path)
    if earlier is not None:
        raw = raw.unionByName(earlier, allowMissingColumns=True)
    records = [read_table(spark, base, f"{name}_records") for name in
               ("order", "profile", "catalog", "payment", "shipment", "status")]
    found = written(missing_events(raw, *records), "missing-events")
    if not found.isEmpty():
        write_event_files(found, path)
    return found


def restore_missing_events(spark: SparkSession, base: str) -> DataFrame:
    """Events that loaded orders lack in the stream, rebuilt and written to a new folder."""
    return publish_missing_events(spark, base, scratch_path(spark, "restored-events"))

"""Decoding, routing and parsing the keyed JSON event stream.

Messages are routed on the message key (exactly one of the five kinds; the
topic is not consulted) and parsed against the kind's fixed schema.  These
functions accept batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.money import parse_money
from orderpulse.schemas import EVENT_KINDS, EVENT_SCHEMAS, JSON_OPTIONS

# Status values that let an event feed the leaderboards.
CONFIRMED = "Confirmed"
PAID = "paid"
DELIVERED = "Delivered"


def decode_envelope(raw: DataFrame) -> DataFrame:
    """Key and value as text, plus the broker coordinates used by reports."""
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp")


def parse_kind(raw: DataFrame, kind: str) -> DataFrame:
    """Messages of one kind with the parsed event as column ``e``.

    The event is exploded from an array of one, since Spark copies any other
    expression into each filter on ``e`` and would parse the text once for every one."""
    return raw.where(F.col("key") == kind).select("*", F.explode(F.array(parsed_event(kind))).alias("e"))


def parsed_event(kind: str) -> Column:
    return F.from_json(F.col("value"), EVENT_SCHEMAS[kind], JSON_OPTIONS)


def any_kind_fields(raw: DataFrame) -> DataFrame:
    """One scan, every kind: each message with its kind-specific parse.

    Adds ``order_id`` and ``event_time`` taken from whichever kind the message
    is, and one struct column per kind that is null for the other kinds.  Only
    the parser of the message's own kind runs on it.
    """
    k = F.col("key")
    parsed = raw.where(k.isin(*EVENT_KINDS)).select(
        "*", *[F.when(k == kind, parsed_event(kind)).alias(f"_{kind}") for kind in EVENT_KINDS])
    return parsed.select(
        "*",
        F.coalesce(*[F.col(f"_{kind}.orderId") for kind in EVENT_KINDS]).alias("order_id"),
        F.coalesce(*[F.col(f"_{kind}.eventTime") for kind in EVENT_KINDS]).alias("event_time"))


def customer_countries(raw: DataFrame) -> DataFrame:
    e = parse_kind(raw, "customer")
    return e.select(F.col("e.orderId").alias("order_id"), F.col("e.address").alias("country"),
                    F.col("e.eventTime").alias("event_time"))


def item_amount(item: Column) -> Column:
    return parse_money(item["totalPrice"])


def event_order_lines(raw: DataFrame) -> DataFrame:
    e = parse_kind(raw, "inventory").select(
        F.col("e.orderId").alias("order_id"), F.col("e.eventTime").alias("event_time"),
        F.explode("e.itemsOrdered").alias("it"))
    return e.select(
        "order_id", F.col("it.product").alias("product"), F.col("it.material").alias("material"),
        F.col("it.soldBy").alias("sold_by"), F.col("it.quantity").alias("quantity"),
        item_amount(F.col("it")).alias("amount"), "event_time")


def confirmed_orders(raw: DataFrame) -> DataFrame:
    e = parse_kind(raw, "order").where(F.col("e.orderStatus") == CONFIRMED)
    return e.select(
        F.col("e.orderId").alias("order_id"), F.col("e.orderStatus").alias("order_status"),
        F.col("e.orderSummary.itemsSubtotal").alias("items_subtotal"),
        F.col("e.orderSummary.tax").alias("tax"), F.col("e.orderSummary.discount").alias("discount"),
        F.col("e.orderSummary.grandTotal").alias("grand_total"),
        F.col("e.created_at").alias("created_at"), F.col("e.eventTime").alias("event_time"))


def paid_payments(raw: DataFrame) -> DataFrame:
    e = parse_kind(raw, "payment").where(F.col("e.paymentStatus") == PAID)
    return e.select(
        F.col("e.orderId").alias("order_id"), F.col("e.transactionId").alias("transaction_id"),
        F.col("e.amount").alias("amount"), F.col("e.eventTime").alias("event_time"))


def delivered_shipments(raw: DataFrame) -> DataFrame:
    e = parse_kind(raw, "shipment").where(F.col("e.shippingStatus") == DELIVERED)
    return e.select(
        F.col("e.orderId").alias("order_id"), F.col("e.trackerId").alias("tracker_id"),
        F.col("e.deliveryTo.name").alias("delivery_name"),
        F.col("e.deliveryTo.mobileNumber").alias("delivery_mobile"),
        F.col("e.deliveryTo.address").alias("delivery_address"),
        F.col("e.updated_at").alias("updated_at"), F.col("e.eventTime").alias("event_time"))


def late_events(raw: DataFrame, delay_seconds: int = 1800) -> DataFrame:
    """Messages that reached the broker more than ``delay_seconds`` after their
    event time: the rows a watermark of that delay may drop."""
    p = any_kind_fields(raw).where(F.col("event_time").isNotNull())
    lateness_us = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return p.where(lateness_us > delay_seconds * 1_000_000).select(
        "topic", "partition", "offset", "key", "order_id", "event_time",
        F.col("timestamp").alias("broker_time"),
        F.floor(lateness_us / 1_000_000).cast("bigint").alias("lateness_seconds"))


def unusable_reason() -> Column:
    """The first reason why no leaderboard can use a message; null if one can."""
    k = F.col("key")
    generic = F.from_json("value", "orderId string, eventTime string", JSON_OPTIONS)
    typed_time = F.coalesce(*[F.when(k == kind, parsed_event(kind)["eventTime"])
                              for kind in EVENT_KINDS])
    # One complete object, and nothing behind it, makes an array of one element.
    whole_object = (generic.isNotNull() & F.trim(F.col("value")).startswith("{")
                    & (F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1))
    dated = F.coalesce(generic["eventTime"].rlike(r"^\d{4}-\d\d-\d\d"), F.lit(False))
    order_id = generic["orderId"]
    return (F.when(k.isNull() | ~k.isin(*EVENT_KINDS), F.lit("unknown_key"))
              .when(~F.coalesce(whole_object, F.lit(False)), F.lit("malformed_json"))
              .when(order_id.isNull() | (order_id == ""), F.lit("missing_order_id"))
              .when(typed_time.isNull() | ~dated, F.lit("missing_event_time")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Messages no leaderboard can use, with the first failing reason."""
    return (raw.select("topic", "partition", "offset", "key", unusable_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))

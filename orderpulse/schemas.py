"""Fixed schemas of the event stream and of the request records.

Events are parsed against these schemas, never inferred: a field missing from
the JSON is null, a mistyped field is null, and unlisted fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS, D = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Event kinds; the message key names the kind and the topic is "<kind>_created".
EVENT_KINDS = ("customer", "inventory", "order", "payment", "shipment")

ORDER_SUMMARY = _struct(("itemsSubtotal", S), ("tax", S), ("discount", S), ("grandTotal", S))
DELIVERY_TO = _struct(("name", S), ("mobileNumber", S), ("address", S))

CUSTOMER_EVENT = _struct(
    ("orderId", S), ("customerId", S), ("name", S), ("mobileNumber", S),
    ("emailId", S), ("address", S), ("eventTime", TS))

INVENTORY_ITEM = _struct(
    ("product", S), ("material", S), ("soldBy", S), ("quantity", I), ("totalPrice", S))

INVENTORY_EVENT = _struct(
    ("orderId", S), ("itemsOrdered", T.ArrayType(INVENTORY_ITEM)), ("eventTime", TS))

ORDER_EVENT = _struct(
    ("orderId", S), ("orderStatus", S), ("orderSummary", ORDER_SUMMARY),
    ("created_at", TS), ("eventTime", TS))

PAYMENT_EVENT = _struct(
    ("orderId", S), ("transactionId", S), ("paymentType", S), ("paymentMethod", S),
    ("amount", S), ("paymentStatus", S), ("processedAt", TS), ("eventTime", TS))

SHIPMENT_EVENT = _struct(
    ("orderId", S), ("trackerId", S), ("deliveryTo", DELIVERY_TO),
    ("shippingStatus", S), ("updated_at", TS), ("eventTime", TS))

EVENT_SCHEMAS = {
    "customer": CUSTOMER_EVENT,
    "inventory": INVENTORY_EVENT,
    "order": ORDER_EVENT,
    "payment": PAYMENT_EVENT,
    "shipment": SHIPMENT_EVENT,
}

# The raw envelope as read from the broker (or its file copy).
EVENT_ENVELOPE = T.StructType([
    T.StructField("key", S), T.StructField("value", S), T.StructField("topic", S),
    T.StructField("partition", I), T.StructField("offset", L),
    T.StructField("timestamp", TS),
])

# JSON options: text without an offset is read as UTC.
JSON_OPTIONS = {"timeZone": "UTC"}

# Request record schemas, as the loads read them.
CATALOG_RECORD = T.StructType([
    T.StructField("request_id", L), T.StructField("offer_id", L),
    T.StructField("product_name", S), T.StructField("material_name", S),
    T.StructField("category_name", S), T.StructField("seller_name", S),
    T.StructField("price", T.DecimalType(10, 2)), T.StructField("tax_rate", T.DecimalType(10, 2)),
    T.StructField("discount_rate", T.DecimalType(10, 2)), T.StructField("created_at", TS),
])

PROFILE_RECORD = T.StructType([
    T.StructField("request_id", L), T.StructField("customer_id", L),
    T.StructField("customer_name", S), T.StructField("mobile_number", S),
    T.StructField("email_id", S), T.StructField("dob", D), T.StructField("gender", S),
    T.StructField("country", S), T.StructField("state", S), T.StructField("city", S),
    T.StructField("postalcode", S), T.StructField("street", S), T.StructField("created_at", TS),
])

ORDER_ITEM = _struct(("id", L), ("quantity", I), ("totalPrice", S))

ORDER_RECORD = T.StructType([
    T.StructField("request_id", L), T.StructField("order_id", S), T.StructField("customer_id", L),
    T.StructField("items", T.ArrayType(ORDER_ITEM)), T.StructField("order_summary", ORDER_SUMMARY),
    T.StructField("created_at", TS),
])

PAYMENT_RECORD = T.StructType([
    T.StructField("request_id", L), T.StructField("createdAt", TS),
    T.StructField("transactionId", S), T.StructField("orderId", S),
    T.StructField("paymentType", S), T.StructField("paymentMethod", S),
    T.StructField("amount", S), T.StructField("paymentStatus", S),
    T.StructField("processedAt", TS),
])

SHIPMENT_RECORD = T.StructType([
    T.StructField("request_id", L), T.StructField("created_at", TS),
    T.StructField("trackerId", S), T.StructField("orderId", S),
    T.StructField("deliveryTo", DELIVERY_TO), T.StructField("status", S),
    T.StructField("updated_at", TS),
])

STATUS_RECORD = T.StructType([
    T.StructField("request_id", L), T.StructField("order_id", S),
    T.StructField("order_status", S), T.StructField("updated_at", TS),
])

CHECKOUT_CHOICE = T.StructType([
    T.StructField("order_id", S), T.StructField("payment_type", S),
    T.StructField("payment_method", S), T.StructField("gateway_status", S),
    T.StructField("shipping_status", S), T.StructField("delivery_gateway_status", S),
    T.StructField("decided_at", TS),
])

"""Reference SQL for the event routing and parsing jobs, for tests against an
independent engine.  Values that are not one JSON object give nulls."""

PARSED = """
  SELECT key, topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(value) AND starts_with(trim(value), '{') THEN value END AS v
  FROM order_events
"""

CUSTOMER_COUNTRIES_SQL = f"""
SELECT v->>'orderId' AS order_id, v->>'address' AS country,
       try_cast(v->>'eventTime' AS TIMESTAMPTZ) AS event_time
FROM ({PARSED}) WHERE key = 'customer'
"""

CONFIRMED_ORDERS_SQL = f"""
SELECT v->>'orderId' AS order_id, v->>'orderStatus' AS order_status,
       v->'orderSummary'->>'itemsSubtotal' AS items_subtotal, v->'orderSummary'->>'tax' AS tax,
       v->'orderSummary'->>'discount' AS discount, v->'orderSummary'->>'grandTotal' AS grand_total,
       try_cast(v->>'created_at' AS TIMESTAMPTZ) AS created_at,
       try_cast(v->>'eventTime' AS TIMESTAMPTZ) AS event_time
FROM ({PARSED}) WHERE key = 'order' AND v->>'orderStatus' = 'Confirmed'
"""

PAID_PAYMENTS_SQL = f"""
SELECT v->>'orderId' AS order_id, v->>'transactionId' AS transaction_id, v->>'amount' AS amount,
       try_cast(v->>'eventTime' AS TIMESTAMPTZ) AS event_time
FROM ({PARSED}) WHERE key = 'payment' AND v->>'paymentStatus' = 'paid'
"""

DELIVERED_SHIPMENTS_SQL = f"""
SELECT v->>'orderId' AS order_id, v->>'trackerId' AS tracker_id,
       v->'deliveryTo'->>'name' AS delivery_name, v->'deliveryTo'->>'mobileNumber' AS delivery_mobile,
       v->'deliveryTo'->>'address' AS delivery_address,
       try_cast(v->>'updated_at' AS TIMESTAMPTZ) AS updated_at,
       try_cast(v->>'eventTime' AS TIMESTAMPTZ) AS event_time
FROM ({PARSED}) WHERE key = 'shipment' AND v->>'shippingStatus' = 'Delivered'
"""

EVENT_ORDER_LINES_SQL = rf"""
WITH i AS (
  SELECT v->>'orderId' AS order_id, try_cast(v->>'eventTime' AS TIMESTAMPTZ) AS event_time,
         unnest(from_json(v->'itemsOrdered',
           '[{{"product":"VARCHAR","material":"VARCHAR","soldBy":"VARCHAR","quantity":"INTEGER","totalPrice":"VARCHAR"}}]')) AS it
  FROM ({PARSED}) WHERE key = 'inventory')
SELECT order_id, it.product AS product, it.material AS material, it.soldBy AS sold_by,
       it.quantity AS quantity,
       CASE WHEN regexp_full_match(regexp_replace(it.totalPrice, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*')
             AND regexp_matches(regexp_replace(it.totalPrice, '[^0-9.]', '', 'g'), '[0-9]')
            THEN try_cast(regexp_replace(it.totalPrice, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) END AS amount,
       event_time
FROM i
"""

LATE_EVENTS_SQL = f"""
WITH e AS (
  SELECT topic, "partition", "offset", key, v->>'orderId' AS order_id,
         try_cast(v->>'eventTime' AS TIMESTAMPTZ) AS event_time, "timestamp" AS broker_time
  FROM ({PARSED})
  WHERE key IN ('customer', 'inventory', 'order', 'payment', 'shipment'))
SELECT topic, "partition", "offset", key, order_id, event_time, broker_time,
       CAST(floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM e
WHERE event_time IS NOT NULL AND epoch_us(broker_time) - epoch_us(event_time) > 1800 * 1000000
"""

EVENT_QUARANTINE_SQL = """
WITH q AS (
  SELECT topic, "partition", "offset", key,
         CASE WHEN key IS NULL OR key NOT IN ('customer', 'inventory', 'order', 'payment', 'shipment')
                THEN 'unknown_key'
              WHEN NOT coalesce(json_valid(value) AND starts_with(trim(value), '{')
                                AND ends_with(trim(value), '}'), false)
                THEN 'malformed_json'
              WHEN value->>'orderId' IS NULL OR value->>'orderId' = '' THEN 'missing_order_id'
              WHEN try_cast(value->>'eventTime' AS TIMESTAMPTZ) IS NULL THEN 'missing_event_time'
         END AS reason
  FROM order_events)
SELECT * FROM q WHERE reason IS NOT NULL
"""

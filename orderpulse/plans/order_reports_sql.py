"""Reference SQL for the reports that follow orders up, for tests against an
independent engine."""

from orderpulse.plans.events_sql import EVENT_QUARANTINE_SQL, PARSED
from orderpulse.plans.leaderboard_sql import FULFILLED_LINES_SQL
from orderpulse.plans.loads_sql import (CURRENT_ORDER_STATUS_SQL, CUSTOMER_ORDER_SQL, LATEST_SHIPMENT_STATUS_SQL,
                                        ORDER_PRODUCTS_SQL, ORDER_SUMMARY_SQL, PAYMENT_TRANSACTION_SQL, money)

OPEN_ORDERS_SQL = f"""
WITH j AS (
  SELECT o.*, s.order_status AS status, s.updated_at AS status_at,
         (SELECT grand_total FROM ({ORDER_SUMMARY_SQL}) t WHERE t.order_id = o.order_id) AS grand_total,
         o.order_id IN (SELECT order_id FROM ({PAYMENT_TRANSACTION_SQL}) WHERE payment_status = 'paid') AS paid,
         t.moved_at, t.delivered_at
  FROM ({CUSTOMER_ORDER_SQL}) o
  LEFT JOIN ({CURRENT_ORDER_STATUS_SQL}) s USING (order_id)
  LEFT JOIN (SELECT order_id, max(updated_at) AS moved_at, min(updated_at) FILTER (delivered) AS delivered_at
             FROM ({LATEST_SHIPMENT_STATUS_SQL}) GROUP BY order_id) t USING (order_id)),
w AS (
  SELECT *, CASE WHEN status = 'Payment failed. Your order has been cancelled. Please try again.' THEN NULL
                 WHEN status = 'Payment on processing. Your order has been pending. Please wait' THEN 'payment'
                 WHEN status IS DISTINCT FROM 'Confirmed' THEN 'status' WHEN moved_at IS NULL THEN 'shipment'
                 WHEN delivered_at IS NULL THEN 'delivery' WHEN NOT paid THEN 'collection' END AS waits_for
  FROM j)
SELECT order_id, customer_id, grand_total, waits_for,
       CASE waits_for WHEN 'status' THEN created_at WHEN 'delivery' THEN moved_at WHEN 'collection' THEN delivered_at
            ELSE status_at END AS since
FROM w WHERE waits_for IS NOT NULL
"""

# Every pair of events of an order is compared.
LEADERBOARD_MISSES_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT key, v, v->>'orderId' AS order_id, epoch_us(try_cast(v->>'eventTime' AS TIMESTAMPTZ)) AS t,
         CASE key WHEN 'order' THEN coalesce(v->>'orderStatus' = 'Confirmed', false)
                  WHEN 'payment' THEN coalesce(v->>'paymentStatus' = 'paid', false)
                  WHEN 'shipment' THEN coalesce(v->>'shippingStatus' = 'Delivered', false) ELSE true END AS kept
  FROM ({PARSED}) WHERE v->>'orderId' IS NOT NULL),
o AS (SELECT order_id, max({money("v->'orderSummary'->>'itemsSubtotal'").replace("10,2", "18,2")}) AS items_subtotal
      FROM e WHERE key = 'order' AND kept GROUP BY order_id),
k AS (SELECT order_id, key, bool_or(kept) AS kept FROM e GROUP BY ALL),
g AS (SELECT a.order_id, b.key, min(abs(a.t - b.t)) AS gap
      FROM e a JOIN e b ON a.order_id = b.order_id AND a.key = 'order' AND a.kept AND b.kept GROUP BY ALL),
r AS (
  SELECT o.*, p.kept AS p, s.kept AS s, c.kept AS c, gp.gap AS gp, gs.gap AS gs, gc.gap AS gc,
         o.order_id IN (SELECT order_id FROM e WHERE key = 'inventory' AND json_array_length(v->'itemsOrdered') > 0) AS items
  FROM o LEFT JOIN k p ON p.order_id = o.order_id AND p.key = 'payment' LEFT JOIN k s ON s.order_id = o.order_id AND s.key = 'shipment'
  LEFT JOIN k c ON c.order_id = o.order_id AND c.key = 'customer' LEFT JOIN g gp ON gp.order_id = o.order_id AND gp.key = 'payment'
  LEFT JOIN g gs ON gs.order_id = o.order_id AND gs.key = 'shipment' LEFT JOIN g gc ON gc.order_id = o.order_id AND gc.key = 'customer'
  WHERE o.order_id NOT IN (SELECT order_id FROM ({FULFILLED_LINES_SQL}))),
w AS (
  SELECT *, CASE WHEN p IS NULL THEN 'no_payment' WHEN NOT p THEN 'payment_status'
                 WHEN coalesce(gp > 900000000, true) THEN 'payment_out_of_time' WHEN s IS NULL THEN 'no_shipment'
                 WHEN NOT s THEN 'shipment_status' WHEN coalesce(gs > 900000000, true) THEN 'shipment_out_of_time'
                 WHEN c IS NULL THEN 'no_customer' WHEN coalesce(gc > 900000000, true) THEN 'customer_out_of_time'
                 WHEN NOT items THEN 'no_items' ELSE 'no_common_match' END AS reason FROM r)
SELECT order_id, reason, CASE reason WHEN 'payment_out_of_time' THEN gp WHEN 'shipment_out_of_time' THEN gs
                                     WHEN 'customer_out_of_time' THEN gc END // 1000000 AS gap_seconds, items_subtotal
FROM w
"""

PUBLISHED_ITEMS_AUDIT_SQL = f"""
WITH f AS (
  SELECT v->>'orderId' AS order_id, v->'itemsOrdered' AS items FROM ({PARSED}) p
  WHERE key = 'inventory' AND (topic, "partition", "offset") NOT IN (
          SELECT (topic, "partition", "offset") FROM ({EVENT_QUARANTINE_SQL}))
    AND v->>'orderId' IN (SELECT order_id FROM ({CUSTOMER_ORDER_SQL}))
  QUALIFY row_number() OVER (PARTITION BY v->>'orderId' ORDER BY "partition", "offset", topic) = 1),
i AS (
  SELECT order_id, try_cast(it->>'id' AS BIGINT) AS offer_id, try_cast(it->>'quantity' AS INTEGER) AS published_quantity,
         {money("it->>'totalPrice'").replace("10,2", "18,2")} AS published_amount, true AS published
  FROM (SELECT order_id, pos, json_extract(items, '$[' || pos || ']') AS it
        FROM f, LATERAL (SELECT unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos) u)
  WHERE try_cast(it->>'id' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, offer_id ORDER BY pos) = 1),
l AS (SELECT order_id, offer_id, quantity AS stored_quantity, total_price AS stored_amount, true AS stored
      FROM ({ORDER_PRODUCTS_SQL}) WHERE order_id IN (SELECT order_id FROM f)),
d AS (
  SELECT *, CASE WHEN published IS NULL THEN 'not_published' WHEN stored IS NULL THEN 'not_stored'
                 WHEN stored_quantity IS DISTINCT FROM published_quantity
                   OR stored_amount IS DISTINCT FROM published_amount THEN 'changed' END AS difference
  FROM l FULL JOIN i USING (order_id, offer_id))
SELECT order_id, offer_id, difference, stored_quantity, published_quantity, stored_amount, published_amount
FROM d WHERE difference IS NOT NULL
"""

CUSTOMER_RETENTION_SQL = f"""
WITH o AS (SELECT customer_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM ({CUSTOMER_ORDER_SQL})),
c AS (SELECT customer_id, min(week) AS cohort_week FROM o GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS customers FROM c GROUP BY 1),
w AS (SELECT cohort_week, customers, CAST(unnest(range(0, ((SELECT max(week) FROM o) - cohort_week) // 7 + 1)) AS INTEGER) AS weeks_later FROM n)
SELECT w.cohort_week, w.weeks_later, w.customers, count(DISTINCT a.customer_id) AS active_customers, count(a.customer_id) AS orders,
       count(DISTINCT a.customer_id) / w.customers AS retention
FROM w LEFT JOIN (SELECT o.*, c.cohort_week FROM o JOIN c USING (customer_id)) a
  ON a.cohort_week = w.cohort_week AND a.week = w.cohort_week + 7 * w.weeks_later
GROUP BY 1, 2, 3
"""

ORDERS_FROM_STREAM_SQL = f"""
WITH e AS (
  SELECT v->>'orderId' AS order_id, key, v, try_cast(v->>'eventTime' AS TIMESTAMPTZ) AS t FROM ({PARSED})
  WHERE (topic, "partition", "offset") NOT IN (SELECT (topic, "partition", "offset") FROM ({EVENT_QUARANTINE_SQL}))
  QUALIFY row_number() OVER (PARTITION BY v->>'orderId', key ORDER BY t DESC, "partition" DESC, "offset" DESC, topic DESC) = 1)
SELECT order_id, max(try_cast(v->>'customerId' AS BIGINT)) FILTER (key = 'customer') AS customer_id,
       max(v->>'address') FILTER (key = 'customer') AS country,
       CAST(max(CASE WHEN json_type(v->'itemsOrdered') = 'ARRAY' THEN json_array_length(v->'itemsOrdered') END)
            FILTER (key = 'inventory') AS INTEGER) AS items,
       max(v->>'orderStatus') FILTER (key = 'order') AS order_status,
       max({money("v->'orderSummary'->>'grandTotal'").replace("10,2", "18,2")}) FILTER (key = 'order') AS grand_total,
       max(v->>'paymentStatus') FILTER (key = 'payment') AS payment_status,
       max(v->>'shippingStatus') FILTER (key = 'shipment') AS shipping_status,
       CAST(count(*) AS INTEGER) AS event_kinds, max(t) AS last_event_time
FROM e GROUP BY order_id
"""

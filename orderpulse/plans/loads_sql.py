"""Reference SQL for the order, status, payment and shipment loads, for
tests against an independent engine."""

from orderpulse.plans.catalog_sql import VALID_CATALOG_RECORDS
from orderpulse.plans.orders_sql import BASKETS
from orderpulse.plans.profiles_sql import ACCEPTED_PROFILES

MONEY = r"""CASE WHEN regexp_full_match(regexp_replace({x}, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*')
             AND regexp_matches(regexp_replace({x}, '[^0-9.]', '', 'g'), '[0-9]')
            THEN try_cast(regexp_replace({x}, '[^0-9.]', '', 'g') AS DECIMAL(10,2)) END"""


def money(x: str) -> str:
    return MONEY.format(x=x)


LOADED_ORDERS = f"""
  SELECT * FROM ({BASKETS}) WHERE customer_id IN (SELECT customer_id FROM ({ACCEPTED_PROFILES}))
"""

CUSTOMER_ORDER_SQL = f"SELECT order_id, customer_id, created_at FROM ({LOADED_ORDERS})"

ORDER_SUMMARY_SQL = f"""
SELECT * FROM (
  SELECT order_id, {money("order_summary.itemsSubtotal")} AS items_subtotal,
         {money("order_summary.tax")} AS tax, {money("order_summary.discount")} AS discount,
         {money("order_summary.grandTotal")} AS grand_total, created_at
  FROM ({LOADED_ORDERS}))
WHERE items_subtotal IS NOT NULL AND tax IS NOT NULL AND discount IS NOT NULL
  AND grand_total IS NOT NULL
"""

ORDER_PRODUCTS_SQL = f"""
WITH i AS (
  SELECT o.order_id, o.created_at, CAST(u.pos - 1 AS INTEGER) AS position,
         o.items[u.pos].id AS offer_id, o.items[u.pos].quantity AS quantity,
         {money("o.items[u.pos].totalPrice")} AS total_price
  FROM ({LOADED_ORDERS}) o, LATERAL (SELECT unnest(range(1, len(o.items) + 1)) AS pos) u)
SELECT order_id, offer_id, quantity, total_price, position, created_at FROM i
WHERE quantity IS NOT NULL AND total_price IS NOT NULL
  AND offer_id IN (SELECT offer_id FROM ({VALID_CATALOG_RECORDS}))
QUALIFY row_number() OVER (PARTITION BY order_id, offer_id ORDER BY position) = 1
"""

ORDER_STATUS_HISTORY_SQL = f"""
SELECT order_id, updated_at, order_status FROM status_records
WHERE order_status IS NOT NULL AND length(order_status) <= 100 AND updated_at IS NOT NULL
  AND order_id IN (SELECT order_id FROM ({LOADED_ORDERS}))
QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY request_id) = 1
"""

CURRENT_ORDER_STATUS_SQL = f"""
SELECT order_id, arg_max(order_status, updated_at) AS order_status, max(updated_at) AS updated_at,
       count(*) AS updates
FROM ({ORDER_STATUS_HISTORY_SQL}) GROUP BY order_id
"""

VALID_PAYMENTS = rf"""
  SELECT * FROM payment_records
  WHERE request_id IS NOT NULL AND createdAt IS NOT NULL AND orderId IS NOT NULL
    AND paymentType IS NOT NULL AND amount IS NOT NULL AND paymentStatus IS NOT NULL
    AND processedAt IS NOT NULL AND {money("amount")} IS NOT NULL
    AND coalesce(length(transactionId), 0) <= 255 AND length(paymentType) <= 20
    AND coalesce(length(paymentMethod), 0) <= 15 AND length(paymentStatus) <= 10
"""

PAYMENT_OUTCOMES_SQL = f"""
WITH k AS (SELECT * FROM ({VALID_PAYMENTS})
           WHERE orderId IN (SELECT order_id FROM ({LOADED_ORDERS}))),
r AS (SELECT request_id,
             CASE WHEN transactionId IS NULL THEN 1
                  ELSE row_number() OVER (PARTITION BY transactionId, orderId
                                          ORDER BY createdAt, request_id) END AS rn
      FROM k)
SELECT p.request_id,
       CASE WHEN v.request_id IS NULL THEN 'invalid' WHEN r.request_id IS NULL THEN 'unknown_order'
            WHEN r.rn = 1 THEN 'loaded' ELSE 'repeat' END AS outcome
FROM payment_records p
LEFT JOIN ({VALID_PAYMENTS}) v ON v.request_id = p.request_id
LEFT JOIN r ON r.request_id = p.request_id
"""

PAYMENT_TRANSACTION_SQL = f"""
SELECT p.request_id, p.transactionId AS transaction_id, p.orderId AS order_id,
       p.paymentType AS payment_type, p.paymentMethod AS payment_method,
       {money("p.amount")} AS amount, p.paymentStatus AS payment_status,
       p.processedAt AS processed_at, p.createdAt AS created_at
FROM payment_records p JOIN ({PAYMENT_OUTCOMES_SQL}) o USING (request_id)
WHERE o.outcome = 'loaded'
"""

VALID_SHIPMENTS = """
  SELECT *, to_json(deliveryTo) AS delivery_to FROM shipment_records
  WHERE created_at IS NOT NULL AND trackerId IS NOT NULL AND orderId IS NOT NULL
    AND deliveryTo IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
    AND length(trackerId) <= 255 AND length(status) <= 20 AND length(to_json(deliveryTo)) <= 255
"""

KNOWN_SHIPMENTS = f"""
  SELECT * FROM ({VALID_SHIPMENTS}) WHERE orderId IN (SELECT order_id FROM ({LOADED_ORDERS}))
"""

SHIPMENT_OUTCOMES_SQL = f"""
WITH r AS (SELECT request_id, row_number() OVER (PARTITION BY trackerId, updated_at
                                                 ORDER BY created_at, request_id) AS rn
           FROM ({KNOWN_SHIPMENTS}))
SELECT s.request_id,
       CASE WHEN v.request_id IS NULL THEN 'invalid' WHEN r.request_id IS NULL THEN 'unknown_order'
            WHEN r.rn = 1 THEN 'loaded' ELSE 'repeat' END AS outcome
FROM shipment_records s
LEFT JOIN ({VALID_SHIPMENTS}) v ON v.request_id = s.request_id
LEFT JOIN r ON r.request_id = s.request_id
"""

SHIPMENT_TRACKER_SQL = f"""
SELECT trackerId AS tracker_id, orderId AS order_id, created_at FROM ({KNOWN_SHIPMENTS})
QUALIFY row_number() OVER (PARTITION BY trackerId ORDER BY created_at, request_id) = 1
"""

SHIPMENT_STATUS_SQL = f"""
SELECT trackerId AS tracker_id, updated_at, status, created_at FROM ({VALID_SHIPMENTS})
WHERE trackerId IN (SELECT tracker_id FROM ({SHIPMENT_TRACKER_SQL}))
QUALIFY row_number() OVER (PARTITION BY trackerId, updated_at ORDER BY created_at, request_id) = 1
"""

LATEST_SHIPMENT_STATUS_SQL = f"""
SELECT h.tracker_id, t.order_id, arg_max(h.status, h.updated_at) AS status,
       max(h.updated_at) AS updated_at, min(h.updated_at) AS first_update,
       coalesce(arg_max(h.status, h.updated_at) = 'Delivered', false) AS delivered
FROM ({SHIPMENT_STATUS_SQL}) h LEFT JOIN ({SHIPMENT_TRACKER_SQL}) t USING (tracker_id)
GROUP BY h.tracker_id, t.order_id
"""

from orderpulse.plans.checkout_sql import DERIVE_ORDER_STATUS_SQL
from orderpulse.plans.orders_sql import ORDER_SUMMARY_BY_LINE_SQL
from orderpulse.plans.profiles_sql import CUSTOMER_DIRECTORY_SQL

SHIPMENT_REQUESTS_SQL = f"""
SELECT s.order_id, d.customer_name AS delivery_name, d.mobile_number AS delivery_mobile,
       d.full_address AS delivery_address, c.decided_at AS created_at
FROM ({DERIVE_ORDER_STATUS_SQL}) s
JOIN checkout_choices c USING (order_id)
JOIN ({BASKETS}) b ON b.order_id = s.order_id
JOIN ({CUSTOMER_DIRECTORY_SQL}) d ON d.customer_id = b.customer_id
WHERE s.order_status = 'Confirmed'
"""

ORDER_SUMMARY_AUDIT_SQL = f"""
SELECT s.order_id, CAST(s.grand_total AS DECIMAL(18,2)) AS stored_grand_total,
       l.grand_total AS computed_grand_total,
       CAST(s.grand_total - l.grand_total AS DECIMAL(18,2)) AS difference,
       CAST(coalesce(l.unpriced_items, len(o.items)) AS INTEGER) AS unpriced_items
FROM ({ORDER_SUMMARY_SQL}) s
LEFT JOIN ({ORDER_SUMMARY_BY_LINE_SQL}) l USING (order_id)
LEFT JOIN ({LOADED_ORDERS}) o USING (order_id)
WHERE l.grand_total IS NULL OR s.grand_total <> l.grand_total
   OR coalesce(l.unpriced_items, len(o.items)) > 0
"""

ORPHAN_REJECTS_SQL = f"""
WITH accepted AS (SELECT customer_id FROM ({ACCEPTED_PROFILES})),
loaded AS ({LOADED_ORDERS}),
items AS (
  SELECT o.request_id, CAST(u.pos - 1 AS INTEGER) AS position, o.items[u.pos].id AS offer_id
  FROM loaded o, LATERAL (SELECT unnest(range(1, len(o.items) + 1)) AS pos) u)
SELECT 'order' AS source, request_id, CAST(NULL AS INTEGER) AS position, 'customer' AS parent,
       CAST(customer_id AS VARCHAR) AS missing_key
FROM ({BASKETS}) WHERE customer_id NOT IN (SELECT customer_id FROM accepted)
UNION ALL
SELECT 'order_item', request_id, position, 'offer', CAST(offer_id AS VARCHAR)
FROM items WHERE offer_id IS NULL OR offer_id NOT IN (SELECT offer_id FROM ({VALID_CATALOG_RECORDS}))
UNION ALL
SELECT 'payment', request_id, NULL, 'order', orderId FROM ({VALID_PAYMENTS})
WHERE orderId NOT IN (SELECT order_id FROM loaded)
UNION ALL
SELECT 'shipment', request_id, NULL, 'order', orderId FROM ({VALID_SHIPMENTS})
WHERE orderId NOT IN (SELECT order_id FROM loaded)
UNION ALL
SELECT 'status', request_id, NULL, 'order', order_id FROM status_records
WHERE order_status IS NOT NULL AND length(order_status) <= 100
  AND (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM loaded))
"""

ORDER_STATUS_TIMELINE_SQL = f"""
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS step, order_status,
       updated_at AS entered_at, lead(updated_at) OVER w AS left_at,
       (epoch_us(lead(updated_at) OVER w) - epoch_us(updated_at)) / 3600000000.0 AS hours_in_status
FROM ({ORDER_STATUS_HISTORY_SQL})
WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH ev AS (
  SELECT value->>'orderId' AS order_id, value->>'paymentStatus' AS status, "offset", "partition"
  FROM order_events
  WHERE key = 'payment' AND json_valid(value) AND starts_with(trim(value), '{{')
    AND value->>'orderId' IS NOT NULL),
last AS (SELECT order_id, arg_max(status, ("offset", "partition")) AS event_status
         FROM ev GROUP BY order_id),
rec AS (SELECT order_id, count(*) AS n, bool_or(payment_status = 'paid') AS paid
        FROM ({PAYMENT_TRANSACTION_SQL}) GROUP BY order_id)
SELECT l.order_id, l.event_status, coalesce(r.n, 0) AS recorded_payments,
       coalesce(r.paid, false) AS recorded_paid
FROM last l LEFT JOIN rec r USING (order_id)
WHERE (coalesce(l.event_status = 'paid', false) AND NOT coalesce(r.paid, false))
   OR (NOT coalesce(l.event_status = 'paid', false) AND coalesce(r.paid, false))
   OR coalesce(r.n, 0) = 0
"""

COLLECT_ITEMS_SQL = f"""
SELECT order_id,
       list(struct_pack(offer_id := offer_id, quantity := quantity, total_price := total_price)
            ORDER BY position) AS items,
       CAST(count(*) AS INTEGER) AS item_count
FROM ({ORDER_PRODUCTS_SQL}) GROUP BY order_id
"""

SHIPMENT_ORDER_SQL = f"""
SELECT orderId AS order_id, delivery_to, created_at FROM ({KNOWN_SHIPMENTS})
QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY created_at, request_id) = 1
"""

DELIVERY_TIME_QUANTILES_SQL = f"""
WITH delivered AS (
  SELECT t.order_id, min(h.updated_at) AS delivered_at
  FROM ({SHIPMENT_STATUS_SQL}) h JOIN ({SHIPMENT_TRACKER_SQL}) t USING (tracker_id)
  WHERE h.status = 'Delivered' GROUP BY t.order_id),
hrs AS (
  SELECT d.country, (epoch_us(x.delivered_at) - epoch_us(o.created_at)) / 3600000000.0 AS hours
  FROM delivered x JOIN ({LOADED_ORDERS}) o USING (order_id)
  JOIN ({CUSTOMER_DIRECTORY_SQL}) d ON d.customer_id = o.customer_id),
ranked AS (
  SELECT country, hours, row_number() OVER (PARTITION BY country ORDER BY hours) AS r,
         count(*) OVER (PARTITION BY country) AS n
  FROM hrs)
SELECT country, max(n) AS delivered_orders,
       max(hours) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_hours,
       max(hours) FILTER (WHERE r = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_hours
FROM ranked GROUP BY country
"""

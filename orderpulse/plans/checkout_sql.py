"""Reference SQL for the payment and status rules, for tests against an
independent engine."""

from orderpulse.plans.orders_sql import BASKETS

PAYMENT_REQUESTS_SQL = f"""
SELECT c.order_id, c.payment_type,
       CASE WHEN c.payment_type = 'prepaid' THEN c.payment_method END AS payment_method,
       b.order_summary.grandTotal AS amount, c.decided_at AS created_at
FROM checkout_choices c LEFT JOIN ({BASKETS}) b ON b.order_id = c.order_id
"""

FIRST_PAYMENT_STATUS = """
  CASE WHEN c.payment_type = 'pay on delivery' THEN 'pending' ELSE c.gateway_status END
"""

DERIVE_ORDER_STATUS_SQL = f"""
SELECT c.order_id, c.payment_type, {FIRST_PAYMENT_STATUS} AS first_payment_status,
       CASE WHEN c.payment_type = 'prepaid' AND c.gateway_status = 'paid' THEN 'Confirmed'
            WHEN c.payment_type = 'prepaid' AND c.gateway_status = 'pending'
              THEN 'Payment on processing. Your order has been pending. Please wait'
            WHEN c.payment_type = 'pay on delivery' THEN 'Confirmed'
            ELSE 'Payment failed. Your order has been cancelled. Please try again.' END AS order_status
FROM checkout_choices c
"""

GATE_SHIPMENTS_SQL = f"""
SELECT s.order_id, s.order_status, s.order_status = 'Confirmed' AS ships,
       CASE WHEN s.order_status = 'Confirmed' THEN c.shipping_status END AS shipping_status
FROM ({DERIVE_ORDER_STATUS_SQL}) s JOIN checkout_choices c USING (order_id)
"""

DECISIONS = f"""
  SELECT s.order_id, s.payment_type, s.first_payment_status, s.order_status,
         c.payment_method AS chosen_method, c.delivery_gateway_status, c.decided_at,
         CASE WHEN s.order_status = 'Confirmed' THEN c.shipping_status END AS shipping_status,
         (s.payment_type = 'pay on delivery' AND s.order_status = 'Confirmed'
          AND c.shipping_status = 'Delivered') AS has_second,
         CASE WHEN s.payment_type = 'prepaid' THEN c.payment_method END AS first_method,
         s.payment_type IS DISTINCT FROM 'pay on delivery' AS first_has_txn
  FROM ({DERIVE_ORDER_STATUS_SQL}) s JOIN checkout_choices c USING (order_id)
"""

COLLECT_ON_DELIVERY_SQL = f"""
SELECT order_id,
       CAST(CASE WHEN has_second THEN 2 ELSE 1 END AS INTEGER) AS attempt,
       CASE WHEN has_second THEN chosen_method ELSE first_method END AS payment_method,
       CASE WHEN has_second THEN
              CASE WHEN chosen_method = 'cash' THEN 'paid' WHEN chosen_method IS NULL THEN 'pending'
                   ELSE delivery_gateway_status END
            ELSE first_payment_status END AS payment_status,
       CASE WHEN has_second THEN NOT (chosen_method IS NULL OR chosen_method = 'cash')
            ELSE first_has_txn END AS has_transaction_id,
       order_status
FROM ({DECISIONS})
"""

FULFILMENT_FUNNEL_SQL = f"""
WITH f AS (
  SELECT d.payment_type, d.first_payment_status, d.order_status, d.shipping_status,
         c.payment_status AS final_payment_status
  FROM ({DECISIONS}) d JOIN ({COLLECT_ON_DELIVERY_SQL}) c USING (order_id)),
g AS (SELECT payment_type, first_payment_status, order_status, shipping_status,
             final_payment_status, count(*) AS orders
      FROM f GROUP BY ALL)
SELECT payment_type, first_payment_status, order_status, shipping_status, final_payment_status,
       coalesce(order_status = 'Confirmed' AND shipping_status = 'Delivered'
                AND final_payment_status = 'paid', false) AS fulfilled,
       orders, CAST(orders AS DOUBLE) / sum(orders) OVER () AS share
FROM g
"""

from orderpulse.plans.catalog_sql import VALID_CATALOG_RECORDS
from orderpulse.plans.orders_sql import BASKET_ITEMS
from orderpulse.plans.profiles_sql import WITH_CURRENCY_SQL

LEADERBOARD_FROM_CHECKOUTS_SQL = f"""
WITH terms AS (
  SELECT offer_id, product_name, material_name, price FROM ({VALID_CATALOG_RECORDS})
  QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY created_at, request_id) = 1),
priced AS (
  SELECT i.order_id, t.product_name AS product, t.material_name AS material, i.quantity,
         CAST(i.quantity * t.price AS DECIMAL(18,2)) AS amount
  FROM ({BASKET_ITEMS}) i JOIN terms t ON t.offer_id = i.offer_id WHERE i.quantity IS NOT NULL),
built AS (
  SELECT b.order_id, w.country FROM ({BASKETS}) b JOIN ({WITH_CURRENCY_SQL}) w USING (customer_id)
  WHERE b.order_id IN (SELECT order_id FROM priced)),
ok AS (
  SELECT d.order_id FROM ({DECISIONS}) d JOIN ({COLLECT_ON_DELIVERY_SQL}) c USING (order_id)
  WHERE d.order_status = 'Confirmed' AND d.shipping_status = 'Delivered' AND c.payment_status = 'paid'),
t AS (
  SELECT b.country, p.product, p.material,
         CAST(coalesce(sum(p.quantity), 0) AS BIGINT) AS total_quantity,
         CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM built b JOIN ok USING (order_id) JOIN priced p USING (order_id)
  GROUP BY b.country, p.product, p.material)
SELECT country, product, material, total_quantity, total_amount,
       CAST(row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC,
            product ASC NULLS FIRST, material ASC NULLS FIRST) AS INTEGER) AS quantity_rank,
       CAST(row_number() OVER (PARTITION BY country ORDER BY total_amount DESC,
            product ASC NULLS FIRST, material ASC NULLS FIRST) AS INTEGER) AS revenue_rank,
       now() AS "timestamp"
FROM t
"""

CONFIRM_ORDERS_SQL = f"""
WITH terms AS (
  SELECT offer_id, price FROM ({VALID_CATALOG_RECORDS})
  QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY created_at, request_id) = 1),
priced AS (
  SELECT DISTINCT i.order_id FROM ({BASKET_ITEMS}) i JOIN terms t ON t.offer_id = i.offer_id
  WHERE i.quantity IS NOT NULL),
built AS (
  SELECT b.order_id FROM ({BASKETS}) b JOIN ({WITH_CURRENCY_SQL}) w USING (customer_id)
  WHERE b.order_id IN (SELECT order_id FROM priced))
SELECT d.order_id, d.order_status, c.payment_status AS final_payment_status, d.shipping_status,
       CAST(CASE WHEN d.has_second THEN 2 ELSE 1 END AS INTEGER) AS attempts,
       CAST(5 AS INTEGER) AS events
FROM built JOIN ({DECISIONS}) d USING (order_id) JOIN ({COLLECT_ON_DELIVERY_SQL}) c USING (order_id)
"""

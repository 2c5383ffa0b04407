"""Reference SQL for the leaderboards and the reports on fulfilled lines,
written as a plain five-way join (every combination of matching events
materialized), for tests that compare the Spark jobs with an independent
engine over the same tables."""


def _fulfilled_lines(source: str) -> str:
    return rf"""
e AS (
  SELECT key, value FROM {source}
  WHERE key IN ('customer','inventory','order','payment','shipment') AND json_valid(value)
    AND starts_with(trim(value), '{{')
),
o AS (SELECT value->>'orderId' AS oid, try_cast(value->>'eventTime' AS TIMESTAMPTZ) AS t
      FROM e WHERE key = 'order' AND value->>'orderStatus' = 'Confirmed'),
p AS (SELECT value->>'orderId' AS oid, try_cast(value->>'eventTime' AS TIMESTAMPTZ) AS t
      FROM e WHERE key = 'payment' AND value->>'paymentStatus' = 'paid'),
s AS (SELECT value->>'orderId' AS oid, try_cast(value->>'eventTime' AS TIMESTAMPTZ) AS t
      FROM e WHERE key = 'shipment' AND value->>'shippingStatus' = 'Delivered'),
c AS (SELECT value->>'orderId' AS oid, try_cast(value->>'eventTime' AS TIMESTAMPTZ) AS t,
             value->>'address' AS country, try_cast(value->>'customerId' AS BIGINT) AS customer_id
      FROM e WHERE key = 'customer'),
i AS (SELECT value->>'orderId' AS oid,
             unnest(from_json(value->'itemsOrdered',
               '[{{"product":"VARCHAR","material":"VARCHAR","soldBy":"VARCHAR","quantity":"INTEGER","totalPrice":"VARCHAR"}}]')) AS it
      FROM e WHERE key = 'inventory'),
lines AS (
  SELECT o.oid AS order_id, o.t AS order_time, c.country, c.customer_id,
         i.it.product AS product, i.it.material AS material, i.it.soldBy AS sold_by,
         i.it.quantity AS quantity,
         CASE WHEN regexp_full_match(regexp_replace(i.it.totalPrice, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*')
               AND regexp_matches(regexp_replace(i.it.totalPrice, '[^0-9.]', '', 'g'), '[0-9]')
              THEN try_cast(regexp_replace(i.it.totalPrice, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) END AS amount
  FROM o
  JOIN p ON p.oid = o.oid AND p.t BETWEEN o.t - INTERVAL 15 MINUTE AND o.t + INTERVAL 15 MINUTE
  JOIN s ON s.oid = o.oid AND s.t BETWEEN o.t - INTERVAL 15 MINUTE AND o.t + INTERVAL 15 MINUTE
  JOIN c ON c.oid = o.oid AND c.t BETWEEN o.t - INTERVAL 15 MINUTE AND o.t + INTERVAL 15 MINUTE
  JOIN i ON i.oid = o.oid
)"""


LINES = _fulfilled_lines("order_events")
DEDUPLICATED_LINES = _fulfilled_lines("(SELECT DISTINCT key, value FROM order_events)")

TOTALS = """
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
"""


def _ranks(partition: str, ties: str) -> str:
    return f"""
  CAST(row_number() OVER (PARTITION BY {partition} ORDER BY total_quantity DESC, {ties}) AS INTEGER) AS quantity_rank,
  CAST(row_number() OVER (PARTITION BY {partition} ORDER BY total_amount DESC, {ties}) AS INTEGER) AS revenue_rank"""


PRODUCT_TIES = "product ASC NULLS FIRST, material ASC NULLS FIRST"


def _leaderboard(lines: str) -> str:
    return f"""
WITH {lines},
t AS (SELECT country, product, material, {TOTALS} FROM lines GROUP BY country, product, material)
SELECT country, product, material, total_quantity, total_amount, {_ranks("country", PRODUCT_TIES)},
       now() AS "timestamp"
FROM t
"""


PRODUCT_LEADERBOARDS_SQL = _leaderboard(LINES)
DEDUPLICATED_LEADERBOARD_SQL = _leaderboard(DEDUPLICATED_LINES)

QUANTITY_LEADERBOARD_SQL = f"""
SELECT country, product, material, total_quantity, quantity_rank AS rank, "timestamp"
FROM ({PRODUCT_LEADERBOARDS_SQL})
"""

REVENUE_LEADERBOARD_SQL = f"""
SELECT country, product, material, total_amount, revenue_rank AS rank, "timestamp"
FROM ({PRODUCT_LEADERBOARDS_SQL})
"""

TOP_N_LEADERBOARD_SQL = f"""
WITH b AS ({PRODUCT_LEADERBOARDS_SQL})
SELECT 'quantity' AS measure, country, product, material,
       CAST(total_quantity AS DECIMAL(28,2)) AS total, quantity_rank AS rank
FROM b WHERE quantity_rank <= 10
UNION ALL
SELECT 'revenue', country, product, material, total_amount, revenue_rank FROM b WHERE revenue_rank <= 10
"""

FULFILLED_LINES_SQL = f"""
WITH {LINES}
SELECT order_id, country, product, material, sold_by, quantity, amount, order_time FROM lines
"""

SELLER_LEADERBOARD_SQL = f"""
WITH {LINES},
t AS (SELECT country, sold_by, {TOTALS} FROM lines GROUP BY country, sold_by)
SELECT country, sold_by, total_quantity, total_amount, {_ranks("country", "sold_by ASC NULLS FIRST")}
FROM t
"""

CUSTOMER_REVENUE_SQL = f"""
WITH {LINES},
t AS (SELECT customer_id, country, count(DISTINCT order_id) AS orders, {TOTALS}
      FROM lines GROUP BY customer_id, country)
SELECT customer_id, country, orders, total_quantity, total_amount,
       CAST(row_number() OVER (PARTITION BY country ORDER BY total_amount DESC,
            customer_id ASC NULLS FIRST) AS INTEGER) AS rank
FROM t
"""

DAILY_COUNTRY_SALES_SQL = f"""
WITH {LINES}
SELECT CAST(order_time AS DATE) AS sale_date, country, count(DISTINCT order_id) AS orders, {TOTALS}
FROM lines GROUP BY CAST(order_time AS DATE), country
"""

WINDOWED_LEADERBOARD_SQL = f"""
WITH {LINES},
w AS (SELECT CAST(CAST(order_time AS DATE) AS TIMESTAMPTZ) - to_days(CAST(k AS INTEGER)) AS window_start,
             country, product, material, quantity, amount
      FROM lines, range(0, 7) r(k)),
t AS (SELECT window_start, country, product, material, {TOTALS}
      FROM w GROUP BY window_start, country, product, material)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, country, product, material,
       total_quantity, total_amount, {_ranks("window_start, country", PRODUCT_TIES)}
FROM t
"""

DAILY_LEADERBOARD_SNAPSHOTS_SQL = f"""
WITH {LINES},
d AS (SELECT CAST(order_time AS DATE) AS day, country, product, material, quantity, amount FROM lines),
days AS (SELECT CAST(g.generate_series AS DATE) AS snapshot_date
         FROM (SELECT min(day) AS lo, max(day) AS hi FROM d) b,
              generate_series(b.lo, b.hi, INTERVAL 1 DAY) g),
t AS (SELECT days.snapshot_date, d.country, d.product, d.material, {TOTALS}
      FROM days JOIN d ON d.day <= days.snapshot_date
      GROUP BY days.snapshot_date, d.country, d.product, d.material)
SELECT snapshot_date, country, product, material, total_quantity, total_amount,
       {_ranks("snapshot_date, country", PRODUCT_TIES)}
FROM t
"""

DISTINCT_BUYERS_SQL = f"""
WITH {LINES}
SELECT country, product, material, count(DISTINCT customer_id) AS buyers, count(*) AS lines
FROM lines GROUP BY country, product, material
"""

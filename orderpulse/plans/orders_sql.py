"""Reference SQL for basket pricing and order totals, for tests against an
independent engine."""

from orderpulse.plans.catalog_sql import VALID_CATALOG_RECORDS
from orderpulse.plans.profiles_sql import WITH_CURRENCY_SQL

BASKETS = """
  SELECT * FROM order_records
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND items IS NOT NULL
    AND created_at IS NOT NULL AND order_summary.itemsSubtotal IS NOT NULL
    AND order_summary.tax IS NOT NULL AND order_summary.discount IS NOT NULL
    AND order_summary.grandTotal IS NOT NULL AND length(order_id) <= 255
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at, request_id) = 1
"""

TERMS_BY_OFFER_ID = f"""
  SELECT offer_id, price, tax_rate, discount_rate FROM ({VALID_CATALOG_RECORDS})
  QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY created_at, request_id) = 1
"""

BASKET_ITEMS = f"""
  SELECT b.order_id, CAST(u.pos - 1 AS INTEGER) AS position, b.items[u.pos].id AS offer_id,
         b.items[u.pos].quantity AS quantity
  FROM ({BASKETS}) b, LATERAL (SELECT unnest(range(1, len(b.items) + 1)) AS pos) u
"""

PRICED_ITEMS = f"""
  SELECT i.order_id, i.position, i.offer_id, i.quantity, t.price,
         (t.price IS NOT NULL AND i.quantity IS NOT NULL) AS priced,
         CAST(i.quantity * t.price AS DECIMAL(18,2)) AS line_total,
         CAST(CAST(i.quantity * t.price AS DECIMAL(18,2)) * t.tax_rate AS DECIMAL(22,4)) AS line_tax,
         CAST(CAST(i.quantity * t.price AS DECIMAL(18,2)) * t.discount_rate AS DECIMAL(22,4)) AS line_discount
  FROM ({BASKET_ITEMS}) i LEFT JOIN ({TERMS_BY_OFFER_ID}) t ON t.offer_id = i.offer_id
"""

PRICE_LINES_SQL = f"""
SELECT order_id, position, offer_id, quantity, price, line_total, line_tax, line_discount
FROM ({PRICED_ITEMS}) WHERE priced
"""

ORDER_SUMMARY_BY_LINE_SQL = f"""
SELECT order_id,
       CAST(sum(line_total) FILTER (WHERE priced) AS DECIMAL(18,2)) AS items_subtotal,
       CAST(sum(round(line_tax, 2)) FILTER (WHERE priced) AS DECIMAL(18,2)) AS tax,
       CAST(sum(round(line_discount, 2)) FILTER (WHERE priced) AS DECIMAL(18,2)) AS discount,
       CAST(sum(line_total) FILTER (WHERE priced) + sum(round(line_tax, 2)) FILTER (WHERE priced)
            - sum(round(line_discount, 2)) FILTER (WHERE priced) AS DECIMAL(18,2)) AS grand_total,
       CAST(count(*) FILTER (WHERE NOT priced) AS INTEGER) AS unpriced_items
FROM ({PRICED_ITEMS}) GROUP BY order_id HAVING count(*) FILTER (WHERE priced) > 0
"""

ORDER_SUMMARY_BY_ORDER_SQL = f"""
SELECT order_id,
       CAST(sum(line_total) FILTER (WHERE priced) AS DECIMAL(18,2)) AS items_subtotal,
       CAST(round(sum(line_tax) FILTER (WHERE priced), 2) AS DECIMAL(18,2)) AS tax,
       CAST(round(sum(line_discount) FILTER (WHERE priced), 2) AS DECIMAL(18,2)) AS discount,
       CAST(round(sum(line_total) FILTER (WHERE priced) + sum(line_tax) FILTER (WHERE priced)
            - sum(line_discount) FILTER (WHERE priced), 2) AS DECIMAL(18,2)) AS grand_total,
       CAST(count(*) FILTER (WHERE NOT priced) AS INTEGER) AS unpriced_items
FROM ({PRICED_ITEMS}) GROUP BY order_id HAVING count(*) FILTER (WHERE priced) > 0
"""


def format_money_sql(amount: str, country: str) -> str:
    """Locale money text in SQL without look-ahead: digits are grouped on the
    reversed whole part (threes, or for India the last three then pairs)."""
    plain = f"CAST(CAST(abs({amount}) AS DECIMAL(38,2)) AS VARCHAR)"
    whole = f"split_part({plain}, '.', 1)"
    cents = f"split_part({plain}, '.', 2)"
    threes = f"reverse(rtrim(regexp_replace(reverse({whole}), '(\\d\\d\\d)', '\\1,', 'g'), ','))"
    head = f"left({whole}, length({whole}) - 3)"
    lakh = (f"CASE WHEN length({whole}) <= 3 THEN {whole} ELSE "
            f"reverse(rtrim(regexp_replace(reverse({head}), '(\\d\\d)', '\\1,', 'g'), ',')) "
            f"|| ',' || right({whole}, 3) END")
    symbol = (f"CASE {country} WHEN 'India' THEN '₹' WHEN 'United Kingdom' THEN '£' "
              f"WHEN 'United States' THEN '$' WHEN 'Canada' THEN '$' WHEN 'Australia' THEN '$' END")
    grouped = f"CASE WHEN {country} = 'India' THEN {lakh} ELSE {threes} END"
    return (f"CASE WHEN {amount} IS NOT NULL AND {symbol} IS NOT NULL THEN "
            f"(CASE WHEN {amount} < 0 THEN '-' ELSE '' END) || {symbol} || {grouped} || '.' || {cents} END")


FORMAT_MONEY_SQL = f"""
SELECT s.order_id, w.country,
       {format_money_sql("s.items_subtotal", "w.country")} AS items_subtotal,
       {format_money_sql("s.tax", "w.country")} AS tax,
       {format_money_sql("s.discount", "w.country")} AS discount,
       {format_money_sql("s.grand_total", "w.country")} AS grand_total
FROM ({ORDER_SUMMARY_BY_LINE_SQL}) s JOIN ({BASKETS}) b USING (order_id)
JOIN ({WITH_CURRENCY_SQL}) w ON w.customer_id = b.customer_id
"""

BUILD_ORDERS_SQL = f"""
WITH terms AS (
  SELECT offer_id, product_name, material_name, seller_name, price, tax_rate, discount_rate
  FROM ({VALID_CATALOG_RECORDS})
  QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY created_at, request_id) = 1),
b AS (SELECT b.order_id, b.customer_id, w.country, w.currency
      FROM ({BASKETS}) b JOIN ({WITH_CURRENCY_SQL}) w USING (customer_id)),
items AS (
  SELECT i.order_id, i.position, i.offer_id, t.product_name, t.material_name, t.seller_name,
         i.quantity, CAST(i.quantity * t.price AS DECIMAL(18,2)) AS line_total,
         round(CAST(CAST(i.quantity * t.price AS DECIMAL(18,2)) * t.tax_rate AS DECIMAL(22,4)), 2) AS tax,
         round(CAST(CAST(i.quantity * t.price AS DECIMAL(18,2)) * t.discount_rate AS DECIMAL(22,4)), 2) AS discount
  FROM ({BASKET_ITEMS}) i JOIN terms t ON t.offer_id = i.offer_id WHERE i.quantity IS NOT NULL)
SELECT b.order_id, b.customer_id, b.country, b.currency,
       list(struct_pack(id := it.offer_id, product := it.product_name, material := it.material_name,
                        sold_by := it.seller_name, quantity := it.quantity,
                        total_price := {format_money_sql("it.line_total", "b.country")},
                        tax := {format_money_sql("it.tax", "b.country")},
                        discount := {format_money_sql("it.discount", "b.country")})
            ORDER BY it.position) AS items,
       struct_pack(itemsSubtotal := {format_money_sql("any_value(s.items_subtotal)", "b.country")},
                   tax := {format_money_sql("any_value(s.tax)", "b.country")},
                   discount := {format_money_sql("any_value(s.discount)", "b.country")},
                   grandTotal := {format_money_sql("any_value(s.grand_total)", "b.country")}) AS order_summary
FROM b JOIN items it USING (order_id) JOIN ({ORDER_SUMMARY_BY_LINE_SQL}) s USING (order_id)
GROUP BY b.order_id, b.customer_id, b.country, b.currency
"""

"""Reference SQL for the catalog loads, stated directly with window
functions over the record table, for tests against an independent engine."""

VALID_CATALOG_RECORDS = """
  SELECT * FROM catalog_records
  WHERE request_id IS NOT NULL AND offer_id IS NOT NULL AND product_name IS NOT NULL
    AND material_name IS NOT NULL AND category_name IS NOT NULL AND seller_name IS NOT NULL
    AND price IS NOT NULL AND tax_rate IS NOT NULL AND discount_rate IS NOT NULL
    AND created_at IS NOT NULL
    AND length(product_name) <= 30 AND length(material_name) <= 30
    AND length(category_name) <= 30 AND length(seller_name) <= 30
"""

CATALOG_OUTCOMES_SQL = f"""
WITH v AS ({VALID_CATALOG_RECORDS}),
r AS (SELECT request_id, row_number() OVER (PARTITION BY product_name, material_name, seller_name
                                            ORDER BY created_at, request_id) AS rn FROM v)
SELECT c.request_id,
       CASE WHEN r.request_id IS NULL THEN 'invalid' WHEN r.rn = 1 THEN 'new_offer'
            ELSE 'known_offer' END AS outcome
FROM catalog_records c LEFT JOIN r ON r.request_id = c.request_id
"""

CATALOG_NAMES_SQL = f"""
WITH v AS ({VALID_CATALOG_RECORDS})
SELECT dimension, name, min(created_at) AS created_at FROM (
  SELECT 'product' AS dimension, product_name AS name, created_at FROM v
  UNION ALL SELECT 'material', material_name, created_at FROM v
  UNION ALL SELECT 'category', category_name, created_at FROM v
  UNION ALL SELECT 'seller', seller_name, created_at FROM v)
GROUP BY dimension, name
"""

PRODUCT_CATEGORY_SQL = f"""
WITH v AS ({VALID_CATALOG_RECORDS})
SELECT product_name, category_name, created_at FROM v
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY created_at, request_id) = 1
"""

OFFER_TERMS_SQL = f"""
WITH v AS ({VALID_CATALOG_RECORDS})
SELECT product_name, material_name, seller_name, offer_id, price, tax_rate, discount_rate, created_at
FROM v
QUALIFY row_number() OVER (PARTITION BY product_name, material_name, seller_name
                           ORDER BY created_at, request_id) = 1
"""

PRODUCT_QUANTITY_SQL = f"""
SELECT product_name, material_name, seller_name, CAST(100 AS INTEGER) AS quantity, created_at
FROM ({OFFER_TERMS_SQL})
"""

OFFER_CATALOG_SQL = f"""
SELECT t.offer_id, t.product_name AS product, t.material_name AS material,
       c.category_name AS category, t.seller_name AS sold_by, t.price,
       t.tax_rate AS tax, t.discount_rate AS discount
FROM ({OFFER_TERMS_SQL}) t JOIN ({PRODUCT_CATEGORY_SQL}) c USING (product_name)
"""

SAMPLE_OFFERS_SQL = f"""
SELECT * FROM ({OFFER_CATALOG_SQL})
ORDER BY md5('42:' || CAST(offer_id AS VARCHAR)) LIMIT 10
"""

IGNORED_CATALOG_CHANGES_SQL = f"""
WITH v AS ({VALID_CATALOG_RECORDS}),
first AS (SELECT * FROM v QUALIFY row_number() OVER (
            PARTITION BY product_name, material_name, seller_name ORDER BY created_at, request_id) = 1),
cats AS ({PRODUCT_CATEGORY_SQL}),
j AS (
  SELECT v.*, f.request_id AS stored_request_id, f.price AS stored_price,
         f.tax_rate AS stored_tax_rate, f.discount_rate AS stored_discount_rate,
         c.category_name AS stored_category
  FROM v JOIN first f USING (product_name, material_name, seller_name)
  JOIN cats c ON c.product_name = v.product_name
  WHERE v.request_id <> f.request_id)
SELECT * FROM (
  SELECT request_id, product_name, material_name, seller_name, created_at, stored_request_id,
         price, stored_price, tax_rate, stored_tax_rate, discount_rate, stored_discount_rate,
         category_name, stored_category,
         list_filter([CASE WHEN price <> stored_price THEN 'price' END,
                      CASE WHEN tax_rate <> stored_tax_rate THEN 'tax_rate' END,
                      CASE WHEN discount_rate <> stored_discount_rate THEN 'discount_rate' END,
                      CASE WHEN category_name <> stored_category THEN 'category' END],
                     lambda x: x IS NOT NULL) AS changed
  FROM j)
WHERE len(changed) > 0
"""

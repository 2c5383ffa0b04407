"""Reference SQL for money parsing, phone normalization and payment name
tables, for tests against an independent engine."""

PARSE_MONEY_SQL = r"""
SELECT request_id, amount AS amount_text,
       CASE WHEN regexp_full_match(regexp_replace(amount, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*')
             AND regexp_matches(regexp_replace(amount, '[^0-9.]', '', 'g'), '[0-9]')
            THEN try_cast(regexp_replace(amount, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) END AS amount
FROM payment_records
"""

NORMALIZE_PHONE_SQL = r"""
WITH d AS (SELECT request_id, country, mobile_number,
                  regexp_replace(mobile_number, '[^0-9]', '', 'g') AS digits FROM profile_records)
SELECT request_id, country, mobile_number,
       CASE WHEN digits IS NULL OR digits = '' THEN NULL
            WHEN country = 'Australia' THEN '+61' || right(digits, 9)
            WHEN country IN ('United States', 'Canada') THEN '+1' || right(digits, 10)
            WHEN country = 'United Kingdom' THEN '+44' || right(digits, 10)
            WHEN country = 'India' THEN '+91' || right(digits, 10)
            ELSE '+' || digits END AS normalized
FROM d
"""

VALID_PAYMENT_RECORDS = rf"""
  SELECT * FROM payment_records
  WHERE request_id IS NOT NULL AND createdAt IS NOT NULL AND orderId IS NOT NULL
    AND paymentType IS NOT NULL AND amount IS NOT NULL AND paymentStatus IS NOT NULL
    AND processedAt IS NOT NULL
    AND regexp_full_match(regexp_replace(amount, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*')
    AND regexp_matches(regexp_replace(amount, '[^0-9.]', '', 'g'), '[0-9]')
    AND try_cast(regexp_replace(amount, '[^0-9.]', '', 'g') AS DECIMAL(10,2)) IS NOT NULL
    AND coalesce(length(transactionId), 0) <= 255 AND length(paymentType) <= 20
    AND coalesce(length(paymentMethod), 0) <= 15 AND length(paymentStatus) <= 10
"""

PAYMENT_DIMENSIONS_SQL = f"""
WITH v AS ({VALID_PAYMENT_RECORDS})
SELECT dimension, name, min(createdAt) AS created_at FROM (
  SELECT 'payment_type' AS dimension, paymentType AS name, createdAt FROM v
  UNION ALL SELECT 'payment_method', paymentMethod, createdAt FROM v
  UNION ALL SELECT 'payment_status', paymentStatus, createdAt FROM v)
WHERE name IS NOT NULL GROUP BY dimension, name
"""

"""Reference SQL for the profile loads.  The acceptance rule is stated in its
sequential form, one record at a time in arrival order with a recursive
query, for tests against the set-based Spark job."""

VALID_PROFILE_RECORDS = """
  SELECT * FROM profile_records
  WHERE request_id IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL
    AND mobile_number IS NOT NULL AND email_id IS NOT NULL AND dob IS NOT NULL
    AND gender IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
    AND postalcode IS NOT NULL AND street IS NOT NULL AND created_at IS NOT NULL
    AND length(customer_name) <= 50 AND length(mobile_number) <= 50 AND length(email_id) <= 50
    AND length(state) <= 50 AND length(city) <= 50 AND length(street) <= 50
    AND length(gender) <= 15 AND length(country) <= 15 AND length(postalcode) <= 30
"""

ACCEPTED_IDS = f"""
  WITH RECURSIVE v AS (
    SELECT request_id, mobile_number, email_id,
           row_number() OVER (ORDER BY created_at, request_id) AS rn
    FROM ({VALID_PROFILE_RECORDS})),
  walk(rn, mobiles, emails, accepted) AS (
    SELECT 0, []::VARCHAR[], []::VARCHAR[], []::BIGINT[]
    UNION ALL
    SELECT v.rn,
           CASE WHEN list_contains(w.mobiles, v.mobile_number) OR list_contains(w.emails, v.email_id)
                THEN w.mobiles ELSE list_append(w.mobiles, v.mobile_number) END,
           CASE WHEN list_contains(w.mobiles, v.mobile_number) OR list_contains(w.emails, v.email_id)
                THEN w.emails ELSE list_append(w.emails, v.email_id) END,
           CASE WHEN list_contains(w.mobiles, v.mobile_number) OR list_contains(w.emails, v.email_id)
                THEN w.accepted ELSE list_append(w.accepted, v.request_id) END
    FROM walk w JOIN v ON v.rn = w.rn + 1)
  SELECT unnest(accepted) AS request_id FROM walk WHERE rn = (SELECT max(rn) FROM walk)
"""

ACCEPTED_PROFILES = f"""
  SELECT * FROM profile_records WHERE request_id IN ({ACCEPTED_IDS})
"""

PROFILE_OUTCOMES_SQL = f"""
SELECT p.request_id, p.customer_id,
       CASE WHEN v.request_id IS NULL THEN 'invalid'
            WHEN a.request_id IS NOT NULL THEN 'accepted' ELSE 'conflict' END AS outcome
FROM profile_records p
LEFT JOIN ({VALID_PROFILE_RECORDS}) v ON v.request_id = p.request_id
LEFT JOIN ({ACCEPTED_IDS}) a ON a.request_id = p.request_id
"""

CUSTOMER_BIO_SQL = f"""
SELECT customer_id, customer_name, mobile_number, email_id, dob, gender, created_at
FROM ({ACCEPTED_PROFILES})
"""


def _level(cols: str) -> str:
    return f"SELECT {cols}, min(created_at) AS created_at FROM ({ACCEPTED_PROFILES}) GROUP BY {cols}"


COUNTRY_SQL = _level("country")
STATE_SQL = _level("country, state")
CITY_SQL = _level("country, state, city")
POSTALCODE_SQL = _level("country, state, city, postalcode")
STREET_SQL = _level("country, state, city, postalcode, street")

ADDRESS_SQL = f"""
SELECT customer_id, mobile_number, email_id, country, state, city, postalcode, street, created_at
FROM ({ACCEPTED_PROFILES})
"""

CUSTOMER_DIRECTORY_SQL = f"""
SELECT customer_id, customer_name, mobile_number, email_id, street, city, state, postalcode, country,
       concat_ws(', ', street, city, state, postalcode, country) AS full_address
FROM ({ACCEPTED_PROFILES})
"""

WITH_CURRENCY_SQL = f"""
SELECT customer_id, country,
       CASE country WHEN 'India' THEN 'en_IN' WHEN 'United States' THEN 'en_US'
                    WHEN 'United Kingdom' THEN 'en_GB' WHEN 'Canada' THEN 'en_CA'
                    WHEN 'Australia' THEN 'en_AU' END AS locale,
       CASE country WHEN 'India' THEN 'INR' WHEN 'United States' THEN 'USD'
                    WHEN 'United Kingdom' THEN 'GBP' WHEN 'Canada' THEN 'CAD'
                    WHEN 'Australia' THEN 'AUD' END AS currency
FROM ({CUSTOMER_DIRECTORY_SQL})
WHERE country IN ('India', 'United States', 'United Kingdom', 'Canada', 'Australia')
"""

SAMPLE_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, mobile_number, email_id, full_address, country
FROM ({CUSTOMER_DIRECTORY_SQL})
ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)) LIMIT 5
"""

SHARED_CONTACT_CLUSTERS_SQL = """
WITH RECURSIVE contacts AS (
  SELECT request_id, 'm:' || mobile_number AS contact FROM profile_records
  WHERE mobile_number IS NOT NULL
  UNION ALL
  SELECT request_id, 'e:' || email_id FROM profile_records WHERE email_id IS NOT NULL),
edges AS (SELECT DISTINCT a.request_id AS src, b.request_id AS dst
          FROM contacts a JOIN contacts b USING (contact)),
reach(node, label) AS (
  SELECT request_id, request_id FROM profile_records
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node),
comp AS (SELECT node AS request_id, min(label) AS cluster_id FROM reach GROUP BY node),
j AS (SELECT p.request_id, p.customer_id, c.cluster_id
      FROM profile_records p JOIN comp c USING (request_id))
SELECT request_id, customer_id, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       (SELECT count(DISTINCT customer_id) FROM j j2 WHERE j2.cluster_id = j.cluster_id) AS accounts
FROM j
"""


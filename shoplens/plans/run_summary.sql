-- Counts reported by the daily run.
WITH e AS (
WITH parsed AS (
WITH a AS (SELECT term, http_status, fetched_at, body,
                  coalesce(http_status BETWEEN 200 AND 299
                           AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS success
           FROM lookup_responses),
     p AS (SELECT term, http_status, fetched_at, success,
                  CASE WHEN success THEN
                       CASE WHEN json_type(body, '$.products[0].nutriscore_grade') = 'VARCHAR'
                            THEN json_extract_string(body, '$.products[0].nutriscore_grade') END
                  END AS nutriscore,
                  CASE WHEN success THEN
                       CASE WHEN json_type(body, '$.products[0].ecoscore_grade') = 'VARCHAR'
                            THEN json_extract_string(body, '$.products[0].ecoscore_grade') END
                  END AS ecoscore,
                  CASE WHEN success THEN
                       CASE WHEN json_type(body, '$.count') IN ('BIGINT', 'UBIGINT')
                            THEN CAST(json_extract(body, '$.count') AS BIGINT) ELSE 0 END
                  ELSE 0 END AS match_count
           FROM a),
     r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY fetched_at DESC, success DESC,
                  http_status DESC NULLS LAST, nutriscore DESC NULLS LAST, ecoscore DESC NULLS LAST,
                  match_count DESC) AS rn
           FROM p)
SELECT term, http_status, nutriscore, ecoscore, match_count FROM r WHERE rn = 1
),
cat AS (SELECT p.product_id, p.name, p.brand, p.price, c.name AS category,
               regexp_replace(concat_ws(' ', p.brand, p.name), '^\s+|\s+$', '', 'g') AS term
        FROM shop_products p JOIN product_categories c ON c.category_id = p.category_id)
SELECT cat.product_id, cat.name, cat.brand, cat.price, cat.category, parsed.nutriscore, parsed.ecoscore,
       coalesce(parsed.match_count, 0) AS match_count
FROM cat LEFT JOIN parsed ON parsed.term = cat.term
),
q AS (
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     m AS (SELECT customer_id,
                  CAST(date_diff('day', max(order_date), DATE '2026-07-01') AS INTEGER) AS recency,
                  CAST(count(*) AS INTEGER) AS frequency,
                  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS monetary
           FROM o GROUP BY customer_id),
     r AS (SELECT *,
                  row_number() OVER (ORDER BY recency, customer_id) AS rr,
                  row_number() OVER (ORDER BY frequency, customer_id) AS fr,
                  row_number() OVER (ORDER BY monetary, customer_id) AS mr,
                  count(*) OVER () AS n
           FROM m),
     s AS (SELECT *,
                  CASE WHEN n = 1 THEN 1 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS r_s,
                  CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS f_s,
                  CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS m_s
           FROM r)
SELECT customer_id, recency, frequency, monetary,
       CAST(r_s AS INTEGER) AS r_score, CAST(f_s AS INTEGER) AS f_score, CAST(m_s AS INTEGER) AS m_score,
       CAST(r_s + f_s + m_s AS INTEGER) AS rfm_score,
       CASE WHEN r_s + f_s + m_s >= 13 THEN 'Champions'
            WHEN r_s + f_s + m_s >= 10 THEN 'Loyaux'
            WHEN r_s + f_s + m_s >= 7 THEN 'Potentiels'
            WHEN r_s + f_s + m_s >= 5 THEN 'A risque'
            ELSE 'Inactifs' END AS segment,
       DATE '2026-07-01' AS snapshot_date
FROM s
)
SELECT (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders WHERE lower(trim(status)) <> 'cancelled')) AS valid_order_count,
       (SELECT count(*) FROM shop_products p JOIN product_categories c ON c.category_id = p.category_id) AS product_count,
       (SELECT count(nutriscore) FROM e) AS graded_count,
       (SELECT count(*) FROM q) AS scored_count

-- The RFM view ranked by total score, best first, ties by customer id.
WITH v AS (
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     c AS (SELECT DISTINCT * FROM shop_customers),
     m AS (SELECT customer_id,
                  CAST(date_diff('day', max(order_date), DATE '2026-07-01') AS INTEGER) AS recency,
                  CAST(count(*) AS INTEGER) AS frequency,
                  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS monetary
           FROM o WHERE customer_id IN (SELECT customer_id FROM c) GROUP BY customer_id),
     t AS (SELECT *,
                  6 - ntile(5) OVER (ORDER BY recency, customer_id) AS r_s,
                  ntile(5) OVER (ORDER BY frequency, customer_id) AS f_s,
                  ntile(5) OVER (ORDER BY monetary, customer_id) AS m_s
           FROM m)
SELECT c.customer_id, c.last_name, c.first_name, c.email, c.city,
       t.recency, t.frequency, t.monetary,
       CAST(r_s AS INTEGER) AS r_score, CAST(f_s AS INTEGER) AS f_score, CAST(m_s AS INTEGER) AS m_score,
       CAST(r_s + f_s + m_s AS INTEGER) AS rfm_score,
       CASE WHEN r_s + f_s + m_s >= 13 THEN 'Champions'
            WHEN r_s + f_s + m_s >= 10 THEN 'Loyaux'
            WHEN r_s + f_s + m_s >= 7 THEN 'Potentiels'
            WHEN r_s + f_s + m_s >= 5 THEN 'A risque'
            ELSE 'Inactifs' END AS segment
FROM t JOIN c ON c.customer_id = t.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY rfm_score DESC, customer_id) AS INTEGER) AS position,
       customer_id, rfm_score, segment, recency, frequency, monetary
FROM v

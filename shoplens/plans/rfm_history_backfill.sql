-- Quantile scores of all buyers at every month start, from the valid orders before it.
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date),
     o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     m AS (SELECT customer_id, snapshot_date,
                  CAST(date_diff('day', max(order_date), snapshot_date) AS INTEGER) AS recency,
                  CAST(count(*) AS INTEGER) AS frequency,
                  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS monetary
           FROM o JOIN d ON order_date < snapshot_date GROUP BY customer_id, snapshot_date),
     r AS (SELECT *,
                  row_number() OVER (PARTITION BY snapshot_date ORDER BY recency, customer_id) AS rr,
                  row_number() OVER (PARTITION BY snapshot_date ORDER BY frequency, customer_id) AS fr,
                  row_number() OVER (PARTITION BY snapshot_date ORDER BY monetary, customer_id) AS mr,
                  count(*) OVER (PARTITION BY snapshot_date) AS n
           FROM m),
     s AS (SELECT *,
                  CASE WHEN n = 1 THEN 1 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS r_s,
                  CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS f_s,
                  CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS m_s
           FROM r)
SELECT customer_id, snapshot_date, recency, frequency, monetary,
       CAST(r_s AS INTEGER) AS r_score, CAST(f_s AS INTEGER) AS f_score, CAST(m_s AS INTEGER) AS m_score,
       CAST(r_s + f_s + m_s AS INTEGER) AS rfm_score,
       CASE WHEN r_s + f_s + m_s >= 13 THEN 'Champions'
            WHEN r_s + f_s + m_s >= 10 THEN 'Loyaux'
            WHEN r_s + f_s + m_s >= 7 THEN 'Potentiels'
            WHEN r_s + f_s + m_s >= 5 THEN 'A risque'
            ELSE 'Inactifs' END AS segment
FROM s

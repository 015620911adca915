-- Buyers whose quantile-cut scores differ from their equal-tile scores, as of 2026-07-01.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     m AS (SELECT customer_id,
                  date_diff('day', max(order_date), DATE '2026-07-01') AS recency,
                  count(*) AS frequency, coalesce(sum(total_amount), 0) AS monetary
           FROM o GROUP BY customer_id),
     r AS (SELECT customer_id,
                  row_number() OVER (ORDER BY recency, customer_id) AS rr,
                  row_number() OVER (ORDER BY frequency, customer_id) AS fr,
                  row_number() OVER (ORDER BY monetary, customer_id) AS mr,
                  ntile(5) OVER (ORDER BY recency, customer_id) AS rt,
                  ntile(5) OVER (ORDER BY frequency, customer_id) AS ft,
                  ntile(5) OVER (ORDER BY monetary, customer_id) AS mt,
                  count(*) OVER () AS n
           FROM m),
     s AS (SELECT customer_id,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_cut,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_cut,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_cut,
                  CAST(6 - rt AS INTEGER) AS r_tile, CAST(ft AS INTEGER) AS f_tile, CAST(mt AS INTEGER) AS m_tile
           FROM r)
SELECT * FROM s WHERE r_cut <> r_tile OR f_cut <> f_tile OR m_cut <> m_tile

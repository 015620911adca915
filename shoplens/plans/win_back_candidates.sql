-- Champions and Loyaux of the latest snapshot whose newest valid order is at least 90 days before 2026-07-01.
WITH s AS (SELECT * FROM rfm_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM rfm_snapshots)),
     o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     c AS (SELECT DISTINCT * FROM shop_customers),
     l AS (SELECT customer_id, max(order_date) AS last_order FROM o GROUP BY customer_id)
SELECT c.customer_id, c.last_name, c.first_name, c.email, s.segment, CAST(s.rfm_score AS INTEGER) AS rfm_score,
       l.last_order, CAST(date_diff('day', l.last_order, DATE '2026-07-01') AS INTEGER) AS days_since_order
FROM s JOIN l ON l.customer_id = s.customer_id JOIN c ON c.customer_id = s.customer_id
WHERE s.segment IN ('Champions', 'Loyaux') AND date_diff('day', l.last_order, DATE '2026-07-01') >= 90

-- Customers whose total score fell by at least 3 from 2026-05-01 to 2026-06-01.
SELECT a.customer_id, a.segment AS from_segment, b.segment AS to_segment,
       CAST(a.rfm_score AS INTEGER) AS from_score, CAST(b.rfm_score AS INTEGER) AS to_score,
       CAST(a.rfm_score AS INTEGER) - CAST(b.rfm_score AS INTEGER) AS score_drop
FROM rfm_snapshots a JOIN rfm_snapshots b ON b.customer_id = a.customer_id
WHERE a.snapshot_date = DATE '2026-05-01' AND b.snapshot_date = DATE '2026-06-01'
  AND CAST(a.rfm_score AS INTEGER) - CAST(b.rfm_score AS INTEGER) >= 3

-- One scatter point per stored row.
SELECT customer_id, snapshot_date, recency, monetary, segment, frequency, rfm_score
FROM rfm_snapshots

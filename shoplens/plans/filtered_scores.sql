-- Stored rows in segments Champions or Loyaux with recency between 0 and 180.
SELECT * FROM rfm_snapshots
WHERE segment IN ('Champions', 'Loyaux') AND recency BETWEEN 0 AND 180

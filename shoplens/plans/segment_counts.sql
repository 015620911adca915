-- Stored rows per non-null segment, smallest first.
SELECT segment, count(*) AS customers FROM rfm_snapshots
WHERE segment IS NOT NULL GROUP BY segment ORDER BY customers, segment

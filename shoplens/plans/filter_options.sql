-- Dashboard filter choices: sorted segments, recency bounds, row count.
SELECT coalesce((SELECT list(segment ORDER BY segment)
                 FROM (SELECT DISTINCT segment FROM rfm_snapshots WHERE segment IS NOT NULL)), []) AS segments,
       coalesce(min(recency), 0) AS recency_min,
       coalesce(max(recency), 365) AS recency_max,
       count(*) AS row_count
FROM rfm_snapshots

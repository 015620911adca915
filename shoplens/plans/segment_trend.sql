-- Size, mean monetary and mean total score per snapshot date and segment.
SELECT snapshot_date, segment, count(*) AS customers,
       avg(CAST(monetary AS DOUBLE)) AS avg_monetary, avg(CAST(rfm_score AS DOUBLE)) AS avg_rfm_score
FROM rfm_snapshots GROUP BY snapshot_date, segment

-- Rows per segment after the filters: three segments, recency 30 to 400.
SELECT segment, count(*) AS customers FROM rfm_snapshots
WHERE segment IN ('Potentiels', 'A risque', 'Inactifs') AND recency BETWEEN 30 AND 400
GROUP BY segment

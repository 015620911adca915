-- Every stored score row.
SELECT rfm_id, customer_id, snapshot_date, recency, frequency, monetary,
       r_score, f_score, m_score, rfm_score, segment
FROM rfm_snapshots

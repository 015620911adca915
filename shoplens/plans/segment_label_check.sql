-- Each stored row's label recomputed from its total score.
WITH x AS (SELECT rfm_id, CAST(rfm_score AS INTEGER) AS rfm_score, segment,
                  CASE WHEN rfm_score >= 13 THEN 'Champions'
                       WHEN rfm_score >= 10 THEN 'Loyaux'
                       WHEN rfm_score >= 7 THEN 'Potentiels'
                       WHEN rfm_score >= 5 THEN 'A risque'
                       ELSE 'Inactifs' END AS label
           FROM rfm_snapshots)
SELECT rfm_id, rfm_score, segment, label, coalesce(segment = label, false) AS matches FROM x

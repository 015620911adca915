-- Mean m_score for each of the 25 (r_score, f_score) cells.
WITH g AS (SELECT CAST(r.range AS INTEGER) AS r_score, CAST(f.range AS INTEGER) AS f_score
           FROM range(1, 6) r CROSS JOIN range(1, 6) f),
     a AS (SELECT CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
                  avg(m_score) AS mean_m
           FROM rfm_snapshots
           WHERE r_score BETWEEN 1 AND 5 AND f_score BETWEEN 1 AND 5
           GROUP BY 1, 2)
SELECT g.r_score, g.f_score, a.mean_m FROM g LEFT JOIN a USING (r_score, f_score)

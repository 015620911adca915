-- Counts per segment on thirty shared equal-width monetary bins (bin found in exact cents).
WITH s AS (SELECT * FROM rfm_snapshots WHERE segment IS NOT NULL),
     b AS (SELECT min(monetary) AS lo, max(monetary) AS hi FROM s),
     x AS (SELECT s.segment, b.lo, b.hi,
                  CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(30, (30 * CAST((s.monetary - b.lo) * 100 AS BIGINT))
                                      // CAST((b.hi - b.lo) * 100 AS BIGINT) + 1) END AS bin
           FROM s CROSS JOIN b)
SELECT segment, CAST(bin AS INTEGER) AS bin,
       CAST(lo AS DOUBLE) + (bin - 1) * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 30 AS lower,
       CASE WHEN hi = lo THEN CAST(lo AS DOUBLE)
            ELSE CAST(lo AS DOUBLE) + bin * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 30 END AS upper,
       count(*) AS count
FROM x GROUP BY segment, bin, lo, hi

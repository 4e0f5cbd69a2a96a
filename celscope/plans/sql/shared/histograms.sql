-- Per series, the non-empty ones of 40 equal bins.
SELECT series, bin, lo + (bin - 1) * (hi - lo) / 40 AS bin_lo, lo + bin * (hi - lo) / 40 AS bin_hi,
       count(*) AS titles
FROM (
    SELECT series, min(x) OVER (PARTITION BY series) AS lo, max(x) OVER (PARTITION BY series) AS hi,
           CASE WHEN lo = hi THEN 1 ELSE least(40, floor(40 * (x - lo) / (hi - lo)) + 1) END::INT AS bin
    FROM input_rows
)
GROUP BY series, bin, lo, hi

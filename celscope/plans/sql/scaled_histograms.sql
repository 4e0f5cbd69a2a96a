WITH bins AS (
    SELECT feature, lo, hi, centre, deviation, count(*) AS titles,
           CASE WHEN lo = hi THEN 1 ELSE least(40, floor(40 * (x - lo) / (hi - lo)) + 1) END::INT AS bin
    FROM scaled_values
    GROUP BY ALL
), edges AS (
    SELECT *, lo + (bin - 1) * (hi - lo) / 40 AS bin_lo, lo + bin * (hi - lo) / 40 AS bin_hi FROM bins
)
SELECT feature, 'Original' AS version, bin, bin_lo, bin_hi, titles FROM edges
UNION ALL
SELECT feature, 'Min-Max', bin, if(lo < hi, (bin - 1) / 40, 0), if(lo < hi, bin / 40, 0), titles FROM edges
UNION ALL
SELECT feature, 'Z-Score', bin, if(lo < hi, (bin_lo - centre) / deviation, 0),
       if(lo < hi, (bin_hi - centre) / deviation, 0), titles
FROM edges

-- Per series, the quartiles, fences, whiskers and number of outliers.
SELECT series, count(*) AS n, q1, median, q3, fence_lo, fence_hi,
       min(x) FILTER (x >= fence_lo) AS whisker_lo,
       max(x) FILTER (x <= fence_hi) AS whisker_hi,
       count(*) FILTER (x NOT BETWEEN fence_lo AND fence_hi) AS n_outliers
FROM input_rows
JOIN (
    SELECT series, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 9) AS fence_lo, round(q3 + 1.5 * (q3 - q1), 9) AS fence_hi
    FROM input_rows
    GROUP BY series
) USING (series)
GROUP BY ALL

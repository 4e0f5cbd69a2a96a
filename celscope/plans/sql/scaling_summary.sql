SELECT feature, version, round_even(avg(value), 4) + 0 AS mean, round_even(var_samp(value), 4) AS variance
FROM scaled_values UNPIVOT (value FOR version IN (x AS 'Original', minmax AS 'Min-Max', zscore AS 'Z-Score'))
GROUP BY ALL

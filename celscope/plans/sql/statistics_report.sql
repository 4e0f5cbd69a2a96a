SELECT *
FROM (
    SELECT 'shape' AS section, 'catalog' AS item, 'rows' AS metric, count(*)::DOUBLE AS value FROM all_titles
    UNION ALL SELECT 'shape', 'catalog', 'filtered_rows', count(*) FROM selected_titles
    UNION ALL SELECT 'shape', 'catalog', 'columns', 41
    UNION ALL SELECT 'missing', column_name, 'missing_pct', missing_pct FROM missing_shares
    UNION ALL
    SELECT 'histogram', bin::VARCHAR, metric, value
    FROM selected_histograms UNPIVOT (value FOR metric IN (bin_lo, bin_hi, titles))
    WHERE series = 'score'
    UNION ALL
    SELECT 'box', series, metric, value
    FROM selected_boxes UNPIVOT (value FOR metric IN (n, q1, median, q3, whisker_lo, whisker_hi, n_outliers))
    WHERE series = 'score'
    UNION ALL
    SELECT 'scaling', version, metric, value
    FROM (
        SELECT version, round_even(avg(scaled), 4) + 0 AS mean, round_even(var_samp(scaled), 4) AS variance
        FROM scaled_values
        UNPIVOT (scaled FOR version IN (x AS 'Original', minmax AS 'Min-Max', zscore AS 'Z-Score'))
        WHERE feature = 'score'
        GROUP BY ALL
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (mean, variance))
    UNION ALL SELECT 'correlation', col_x, col_y, r FROM measure_correlations WHERE population = 'default'
)
WHERE EXISTS (FROM selected_titles)

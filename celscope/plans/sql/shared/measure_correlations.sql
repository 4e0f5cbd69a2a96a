-- Every ordered pair of eligible measures in each population that has at least two.
WITH eligible_values AS (
    SELECT v.* FROM measured_values v JOIN measure_coverage USING (population, preset_id, column_name)
    WHERE eligible
)
SELECT population, preset_id, a.column_name AS col_x, b.column_name AS col_y, count(a.x + b.x) AS n,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN round_even(corr(a.x, b.x), 2) + 0 END AS r
FROM eligible_values a
JOIN eligible_values b USING (population, preset_id, title_id)
GROUP BY population, preset_id, col_x, col_y
QUALIFY count(*) OVER (PARTITION BY population, preset_id) > 1

-- Whether each measure has enough values in each population to be correlated.
SELECT population, preset_id, column_name, count(*) AS titles, count(x) AS non_null,
       greatest(25, titles // 10) AS min_valid, non_null >= min_valid AS eligible
FROM measured_values
GROUP BY population, preset_id, column_name

WITH points AS (
    SELECT title_id, coalesce(type, 'Unknown') AS type, score, members FROM selected_titles WHERE members > 0
), lines AS (
    SELECT type, regr_slope(score, log10(members)) AS slope, regr_intercept(score, log10(members)) AS intercept
    FROM points
    GROUP BY type
    HAVING count(*) >= 10 AND min(members) < max(members)
)
SELECT points.*, intercept + slope * log10(members) AS expected_score,
       row_number() OVER (PARTITION BY type ORDER BY round(score - expected_score, 9) DESC, title_id)::INT AS position
FROM points JOIN lines USING (type)
QUALIFY position <= 12

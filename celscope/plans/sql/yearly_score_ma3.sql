SELECT year_clean, avg(score) AS avg_score,
       avg(avg_score) OVER (ORDER BY year_clean ROWS 2 PRECEDING) AS avg_score_ma3
FROM all_titles
WHERE year_clean IS NOT NULL
GROUP BY year_clean

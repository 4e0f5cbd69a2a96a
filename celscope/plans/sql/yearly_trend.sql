SELECT *, avg(titles) OVER recent AS titles_ma3, avg(avg_score) OVER recent AS avg_score_ma3
FROM (SELECT year_clean, count(*) AS titles, avg(score) AS avg_score FROM selected_titles GROUP BY ALL)
WINDOW recent AS (ORDER BY year_clean ROWS 2 PRECEDING)

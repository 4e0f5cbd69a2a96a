SELECT *, avg(titles) OVER recent AS titles_ma3, avg(avg_score) OVER recent AS avg_score_ma3
FROM (SELECT preset_id, year_clean, count(*) AS titles, avg(score) AS avg_score
      FROM preset_titles
      WHERE is_selected AND year_clean IS NOT NULL
      GROUP BY ALL)
WINDOW recent AS (PARTITION BY preset_id ORDER BY year_clean ROWS 2 PRECEDING)

SELECT genre, year_clean, titles, avg_score, titles / released AS year_share,
       avg(titles) OVER recent AS titles_ma3, avg(avg_score) OVER recent AS avg_score_ma3
FROM (SELECT genre, year_clean, count(*) AS titles, avg(score) AS avg_score
      FROM (SELECT unnest(list_distinct(genres_list)) AS genre, year_clean, score FROM selected_titles)
      GROUP BY ALL)
JOIN (SELECT year_clean, count(*) AS released FROM selected_titles GROUP BY ALL) USING (year_clean)
WINDOW recent AS (PARTITION BY genre ORDER BY year_clean ROWS 2 PRECEDING)

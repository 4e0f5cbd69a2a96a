SELECT year_clean, count(*) AS titles, avg(titles) OVER (ORDER BY year_clean ROWS 2 PRECEDING) AS titles_ma3
FROM all_titles
WHERE year_clean IS NOT NULL
GROUP BY year_clean

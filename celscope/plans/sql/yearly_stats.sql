SELECT year_clean, count(*) AS titles, avg(score) AS avg_score FROM selected_titles GROUP BY ALL

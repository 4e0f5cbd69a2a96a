SELECT *, row_number() OVER (ORDER BY titles DESC, source_class)::INT AS position
FROM (SELECT source_class, count(*) AS titles, avg(score) AS avg_score FROM selected_titles GROUP BY ALL)

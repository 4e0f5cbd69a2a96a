SELECT *, row_number() OVER (ORDER BY titles DESC, type)::INT AS position
FROM (SELECT coalesce(type, 'Unknown') AS type, count(*) AS titles FROM selected_titles GROUP BY 1)

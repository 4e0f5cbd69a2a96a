SELECT *, row_number() OVER (PARTITION BY control ORDER BY value)::INT AS position
FROM (SELECT 'type' AS control, type AS value FROM all_titles WHERE type IS NOT NULL
      UNION SELECT 'genre', unnest(genres_list) FROM all_titles)

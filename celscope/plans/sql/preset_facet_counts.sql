SELECT *, count(*) AS titles
FROM (SELECT preset_id, 'type' AS control, type AS value FROM preset_titles WHERE genres_pass AND type IS NOT NULL
      UNION ALL
      SELECT preset_id, 'genre', unnest(list_distinct(genres_list)) FROM preset_titles WHERE type_passes)
GROUP BY ALL

SELECT kind, variant, count(*) AS titles,
       first(variant) OVER alike AS usual, first(titles) OVER alike AS usual_titles
FROM (SELECT 'type' AS kind, type AS variant FROM all_titles
      UNION ALL SELECT 'genre', unnest(list_distinct(genres_list)) FROM all_titles
      UNION ALL SELECT 'theme', unnest(list_distinct(themes_list)) FROM all_titles
      UNION ALL SELECT 'studio', unnest(list_distinct(studios_list)) FROM all_titles)
GROUP BY kind, variant
WINDOW alike AS (PARTITION BY kind, lower(regexp_replace(variant, '[\s\v\pZ]', '', 'g')) ORDER BY titles DESC, variant)
QUALIFY variant <> usual

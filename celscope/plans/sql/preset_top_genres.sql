SELECT preset_id, genre, count(*) AS mentions,
       row_number() OVER (PARTITION BY preset_id ORDER BY mentions DESC, genre)::INT AS position
FROM (SELECT preset_id, top_n, unnest(genres_list) AS genre FROM preset_titles WHERE is_selected)
GROUP BY preset_id, top_n, genre
QUALIFY position <= top_n

SELECT *, row_number() OVER (PARTITION BY genre ORDER BY popularity_to_age_ratio DESC, title_id)::INT AS position
FROM (SELECT unnest(list_distinct(genres_list)) AS genre, title_id, title, popularity_to_age_ratio
      FROM selected_titles
      WHERE popularity_to_age_ratio IS NOT NULL)
QUALIFY position <= 12

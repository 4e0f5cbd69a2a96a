SELECT DISTINCT unnest(genres_list) AS genre FROM all_titles

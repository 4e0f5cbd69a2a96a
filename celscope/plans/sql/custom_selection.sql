SELECT title_id, score, year_clean, genres_list
FROM all_titles
WHERE (score BETWEEN 6.5 AND 8.5) IS NOT FALSE
  AND (year_clean BETWEEN 2000 AND 2020) IS NOT FALSE
  AND type = 'Movie'
  AND list_has_any(genres_list, ['Action', 'Sci-Fi', 'Children''s'])

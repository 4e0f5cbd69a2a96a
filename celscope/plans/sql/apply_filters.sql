SELECT title_id, score, year_clean, type, genres
FROM all_titles
JOIN default_bounds ON score BETWEEN 7 AND score_max AND year_clean BETWEEN 2011 AND year_max
WHERE type = 'TV' AND list_has_any(genres_list, ['Drama', 'Comedy'])

SELECT title_id, genres FROM all_titles WHERE list_has_any(genres_list, ['Action', 'Sci-Fi', 'Children''s'])

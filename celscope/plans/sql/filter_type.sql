SELECT title_id, type FROM all_titles WHERE type = 'Movie'

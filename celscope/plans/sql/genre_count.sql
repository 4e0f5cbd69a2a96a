SELECT title_id, genres, genre_count FROM all_titles

SELECT title_id, genres_list, studios_list, themes_list, genre_count, primary_studio, top_tier_studio_flag
FROM all_titles

SELECT title_id, genres, studios, themes, genres_list, studios_list, themes_list FROM all_titles

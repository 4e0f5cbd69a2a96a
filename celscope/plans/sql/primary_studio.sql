SELECT title_id, studios, primary_studio FROM all_titles

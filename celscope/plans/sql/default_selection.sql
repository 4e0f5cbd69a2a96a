SELECT title_id, score, year_clean FROM selected_titles

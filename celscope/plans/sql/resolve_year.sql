SELECT title_id, year, start_date, year_clean FROM all_titles

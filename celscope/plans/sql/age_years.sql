SELECT title_id, year_clean, age_years FROM all_titles

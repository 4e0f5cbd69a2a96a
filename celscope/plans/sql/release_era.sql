SELECT title_id, year_clean, release_era FROM all_titles

SELECT title_id, type, est_duration_min FROM all_titles

SELECT title_id, episodes, est_duration_min, total_watch_time_hours FROM all_titles

SELECT title_id, est_duration_min, total_watch_time_hours, binge_category FROM all_titles

SELECT title_id, total_watch_time_hours, binge_category FROM all_titles

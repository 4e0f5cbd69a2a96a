SELECT title_id, year_clean FROM all_titles JOIN default_bounds ON year_clean BETWEEN 2011 AND year_max

SELECT title_id, members, age_years, popularity_to_age_ratio FROM all_titles

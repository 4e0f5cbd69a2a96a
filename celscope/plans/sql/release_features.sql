SELECT title_id, year_clean, release_era, age_years, popularity_to_age_ratio FROM all_titles

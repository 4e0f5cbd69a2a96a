SELECT title_id, studios, top_tier_studio_flag FROM all_titles

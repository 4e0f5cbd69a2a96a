SELECT title_id, title, type, score, episodes, year_clean, members, engagement_ratio, completion_ratio, drop_rate,
       binge_category
FROM selected_titles

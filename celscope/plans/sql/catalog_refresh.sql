SELECT title_id, d.fetch_id AS details_fetch_id, s.fetch_id AS stats_fetch_id, title, type, score, members, total,
       year_clean, primary_studio, engagement_ratio, completion_ratio, drop_rate
FROM current_details d
LEFT JOIN current_stats s USING (title_id)

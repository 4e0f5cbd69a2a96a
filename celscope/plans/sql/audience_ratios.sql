SELECT title_id, engagement_ratio, hype_vs_action_ratio, completion_ratio, backlog_ratio, drop_rate
FROM whole_catalog

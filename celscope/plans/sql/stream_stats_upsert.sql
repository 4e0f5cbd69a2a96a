SELECT title_id, fetch_id, fetched_at, watching, completed, on_hold, dropped, plan_to_watch, total
FROM current_stats

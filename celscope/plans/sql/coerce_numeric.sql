SELECT fetch_id, title_id, watching, completed, on_hold, dropped, plan_to_watch, total FROM stats_feed

SELECT * EXCLUDE (received_at, side, watching, completed, on_hold, dropped, plan_to_watch, total)
FROM delivered_records
WHERE side = 'details'

SELECT side, delivery_id, title_id, count(*) AS n FROM delivered_records GROUP BY ALL HAVING n > 1

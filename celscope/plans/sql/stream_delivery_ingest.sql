SELECT title_id, delivery_id, title, type, score, members, year_clean, completion_ratio
FROM delivered_catalog
WHERE title_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY received_at DESC, delivery_id DESC) = 1

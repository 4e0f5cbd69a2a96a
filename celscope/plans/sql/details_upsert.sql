SELECT * EXCLUDE (received_at, removed)
FROM (SELECT * FROM title_details
      UNION ALL BY NAME
      SELECT * FROM detail_updates WHERE title_id IS NOT NULL AND fetched_at IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1
    AND removed IS NOT TRUE

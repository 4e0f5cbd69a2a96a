-- Each title's latest details, fetched or from the snapshot, unless it has been removed.
SELECT *
FROM (SELECT * FROM all_titles UNION ALL BY NAME SELECT * FROM detail_fetches)
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1
    AND removed IS NOT TRUE

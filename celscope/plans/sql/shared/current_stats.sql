-- Each title's latest stats, fetched or from the snapshot.
SELECT *
FROM (SELECT * FROM all_stats UNION ALL BY NAME SELECT * FROM stats_fetches)
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1

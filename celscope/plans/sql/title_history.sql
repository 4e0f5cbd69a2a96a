WITH observed AS (
    SELECT title_id, fetched_at, removed,
           CASE WHEN NOT removed THEN COLUMNS(['type', 'score', 'episodes', 'primary_studio']) END
    FROM detail_fetches
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY title_id, fetched_at)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY title_id, removed, type, score, episodes, primary_studio
                                 ORDER BY fetched_at) AS island
    FROM observed
)
SELECT title_id, min(fetched_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY title_id ORDER BY valid_from) AS valid_to,
       removed, type, score, episodes, primary_studio, count(*) AS fetches
FROM islands
GROUP BY title_id, removed, type, score, episodes, primary_studio, island

SELECT *, (fetch_day - lag(fetch_day) OVER days)::INT AS days_since, total - lag(total) OVER days AS total_change
FROM (
    SELECT title_id, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
           count(*) OVER (PARTITION BY title_id, fetch_day) AS fetches, total, completion_ratio
    FROM stats_fetches
    WHERE total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title_id, fetch_day ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
WINDOW days AS (PARTITION BY title_id ORDER BY fetch_day)

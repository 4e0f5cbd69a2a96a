SELECT side,
       CASE WHEN seconds IS NULL THEN 'unusable'
            WHEN seconds < 0 THEN 'early'
            WHEN seconds <= 60 THEN 'within a minute'
            WHEN seconds <= 3600 THEN 'within an hour'
            WHEN seconds <= 86400 THEN 'within a day'
            WHEN seconds <= 604800 THEN 'within a week'
            ELSE 'later' END AS delay,
       count(DISTINCT fetch_id) AS fetches, count(*) - fetches AS copies, max(seconds) AS max_seconds
FROM (
    SELECT side, fetch_id,
           CASE WHEN title_id IS NOT NULL THEN (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 END AS seconds
    FROM (SELECT 'details' AS side, * FROM detail_updates
          UNION ALL BY NAME SELECT 'stats' AS side, * FROM stats_updates)
)
GROUP BY side, delay

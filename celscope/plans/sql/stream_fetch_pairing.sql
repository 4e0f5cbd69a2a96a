SELECT d.fetch_id AS details_fetch_id, d.title_id, d.fetched_at, d.score, s.fetch_id AS stats_fetch_id,
       s.completion_ratio
FROM detail_fetches d
LEFT JOIN stats_fetches s
  ON s.title_id = d.title_id AND epoch_us(s.fetched_at) - epoch_us(d.fetched_at) BETWEEN 0 AND 600000000
WHERE NOT d.removed
QUALIFY row_number() OVER (PARTITION BY d.fetch_id ORDER BY s.fetched_at, s.fetch_id) = 1

SELECT s.fetch_id, s.title_id, s.fetched_at,
       CASE WHEN d.removed THEN 'removed'
            WHEN NOT d.removed THEN 'fetch'
            WHEN t.title_id IS NOT NULL THEN 'snapshot'
            ELSE 'none' END AS origin,
       d.fetch_id AS details_fetch_id,
       CASE origin WHEN 'fetch' THEN d.type WHEN 'snapshot' THEN t.type END AS type,
       CASE origin WHEN 'fetch' THEN d.score WHEN 'snapshot' THEN t.score END AS score,
       s.completion_ratio
FROM stats_fetches s
ASOF LEFT JOIN (FROM detail_fetches QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY title_id, fetched_at)) d
  ON s.title_id = d.title_id AND s.fetched_at >= d.fetched_at
LEFT JOIN all_titles t ON s.title_id = t.title_id

SELECT side, title_id, count(*) AS n, count(DISTINCT fetch_id) AS fetches
FROM (SELECT 'details' AS side, title_id, fetch_id FROM detail_updates
      UNION ALL SELECT 'stats', title_id, fetch_id FROM stats_updates)
GROUP BY ALL
HAVING n > 1

SELECT title_id, 'details_only' AS side, members AS audience FROM all_titles ANTI JOIN all_stats USING (title_id)
UNION ALL
SELECT title_id, 'stats_only', total FROM all_stats ANTI JOIN all_titles USING (title_id)

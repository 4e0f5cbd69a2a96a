SELECT fetch_id, title_id, fetched_at, score, year_clean, release_era, genres_list, primary_studio,
       engagement_ratio, completion_ratio
FROM detail_fetches
LEFT JOIN all_stats USING (title_id)
WHERE NOT removed

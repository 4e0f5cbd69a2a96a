SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, coalesce(type, 'Unknown') AS type,
       count(*) AS fetches, count(DISTINCT title_id) AS titles,
       avg(completion_ratio) AS avg_completion, avg(drop_rate) AS avg_drop
FROM stats_fetches
LEFT JOIN all_titles USING (title_id)
GROUP BY 1, 2

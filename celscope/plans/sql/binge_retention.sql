SELECT binge_category, count(*) AS titles, avg(completion_ratio) AS avg_completion,
       avg(backlog_ratio) AS avg_backlog, avg(drop_rate) AS avg_drop
FROM selected_titles
GROUP BY ALL

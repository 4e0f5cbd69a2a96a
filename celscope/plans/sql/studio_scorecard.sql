SELECT studio, count(*) AS titles, count(*) FILTER (studio = primary_studio) AS led_titles,
       min(year_clean) AS first_year, max(year_clean) AS last_year,
       avg(score) AS avg_score, median(score) AS median_score,
       sum(score * scored_by) FILTER (scored_by > 0)
           / sum(scored_by) FILTER (scored_by > 0 AND score IS NOT NULL) AS weighted_score,
       first(title_id ORDER BY score DESC, title_id) FILTER (score IS NOT NULL) AS best_title_id
FROM (SELECT *, unnest(list_distinct(studios_list)) AS studio FROM all_titles)
WHERE studio <> 'Unknown'
GROUP BY studio

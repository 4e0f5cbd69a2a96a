SELECT preset_id, if(statistics_view, 'statistics', 'exploration') AS view_name, count(title_id) AS titles,
       if(titles > 0, 'written', 'empty') AS status,
       CASE WHEN statistics_view AND titles > 0
            THEN count(score + episodes + engagement_ratio + completion_ratio + drop_rate) > 0 END AS has_scaling,
       CASE WHEN statistics_view AND titles > 0 THEN eligible_measures >= 2 END AS has_correlation
FROM resolved_presets
LEFT JOIN (FROM preset_titles WHERE is_selected) USING (preset_id)
LEFT JOIN (SELECT preset_id, count(*) FILTER (eligible) AS eligible_measures
           FROM measure_coverage
           WHERE population = 'preset'
           GROUP BY ALL) USING (preset_id)
GROUP BY preset_id, statistics_view, eligible_measures

SELECT preset_id, score_lo, score_hi, year_lo, year_hi, count(title_id) AS titles, avg(score) AS avg_score,
       avg(episodes) AS avg_episodes, avg(members) AS avg_members
FROM resolved_presets
LEFT JOIN (FROM preset_titles WHERE is_selected) USING (preset_id)
GROUP BY ALL

SELECT release_era, top_tier_studio_flag, count(*) AS titles,
       titles / sum(titles) OVER (PARTITION BY release_era) AS era_share,
       avg(score) AS avg_score, avg(members) AS avg_members, avg(engagement_ratio) AS avg_engagement
FROM selected_titles
GROUP BY release_era, top_tier_studio_flag

SELECT *
FROM complete_features
JOIN (SELECT title_id, feature, minmax, zscore FROM scaled_values)
PIVOT (first(minmax) AS minmax, first(zscore) AS zscore FOR feature IN (
    'score', 'members', 'favorites', 'episodes', 'engagement_ratio', 'completion_ratio', 'drop_rate'))
USING (title_id)

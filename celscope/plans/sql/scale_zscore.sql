SELECT title_id, COLUMNS('^(score|members|favorites|episodes|.*_ratio|drop_rate)$') AS "\1_zscore"
FROM (SELECT title_id, feature, zscore FROM scaled_values)
PIVOT (first(zscore) FOR feature IN (
    'score', 'members', 'favorites', 'episodes', 'engagement_ratio', 'completion_ratio', 'drop_rate'))

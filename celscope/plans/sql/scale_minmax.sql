SELECT title_id, COLUMNS('^(score|members|favorites|episodes|.*_ratio|drop_rate)$') AS "\1_minmax"
FROM (SELECT title_id, feature, minmax FROM scaled_values)
PIVOT (first(minmax) FOR feature IN (
    'score', 'members', 'favorites', 'episodes', 'engagement_ratio', 'completion_ratio', 'drop_rate'))

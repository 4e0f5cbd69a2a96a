SELECT preset_id, col_x, col_y, n, r
FROM measure_correlations,
     (SELECT ['score', 'scored_by', 'members', 'favorites', 'episodes', 'rank', 'popularity', 'watching',
              'completed', 'dropped'] AS measures)
WHERE population = 'preset' AND list_position(measures, col_x) < list_position(measures, col_y)

SELECT col_x, col_y, n, r FROM measure_correlations WHERE population = 'all'

SELECT * FROM default_bounds

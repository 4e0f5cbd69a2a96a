SELECT * FROM complete_features

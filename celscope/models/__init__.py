"""Models trained on the cluster: clustering, PCA, and prediction of missing title attributes."""

"""DataFrame-to-DataFrame operators: joins, split, ranking, profiles, matrix, ALS, KNN, evaluation."""

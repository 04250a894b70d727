"""Random forest for predicting corrective maintenance: splits, features, training, evaluation and inference."""

"""Model training pipeline: feature engineering, class balancing, training, run tracking and deployment."""

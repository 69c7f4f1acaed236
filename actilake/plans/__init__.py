"""Composed jobs: import, preparation, dataset building, training and prediction."""

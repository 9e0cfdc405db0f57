"""Models and weights learned from manual reviews or from unlabeled data."""

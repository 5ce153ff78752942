"""Models trained on the data lake's history. Each is evaluated on a holdout of the most recent days."""

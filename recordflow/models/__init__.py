"""Models trained on historical records. Models are stored as tables, so training and scoring are fully distributed."""

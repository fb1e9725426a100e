"""Training, evaluating, registering and applying a multiclass classifier."""

"""Training, persistence and batch scoring for trip models."""

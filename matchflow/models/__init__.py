"""Training, persistence, scoring and explainability for outcome models."""

"""Training, persistence, scoring and explanation of churn models."""

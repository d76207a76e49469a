"""The 30-day readmission model: features, training, scoring, evaluation and monitoring."""

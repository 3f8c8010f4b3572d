"""Linear models: splitting, fitting, scoring, tuning and tracking."""

"""Jobs that monitor model performance and drift."""

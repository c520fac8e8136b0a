"""Credit-report features, scorecard scoring and model monitoring on Spark."""

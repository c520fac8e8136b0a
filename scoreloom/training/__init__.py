"""Model training on loan outcomes: binning, regression, calibration, benchmarking and feature selection."""

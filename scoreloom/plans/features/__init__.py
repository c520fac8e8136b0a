"""Jobs that build monthly panels and features from the archive."""

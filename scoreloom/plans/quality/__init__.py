"""Data quality jobs for the feed and the archive."""

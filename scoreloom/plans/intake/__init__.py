"""Jobs that parse requests and clean the archive."""

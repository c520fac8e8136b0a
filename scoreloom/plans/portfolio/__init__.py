"""Jobs that track customers and contracts across reports."""

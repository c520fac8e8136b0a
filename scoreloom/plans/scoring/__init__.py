"""Jobs that score requests, report files and the archive."""

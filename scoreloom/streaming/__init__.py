"""Streaming jobs that never drop late rows and resume after a restart without data loss or duplicates."""

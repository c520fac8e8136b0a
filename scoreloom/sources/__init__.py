"""Readers and writers for input tables, report files, scorecards and stored results."""

"""NumPy routines that the operators run inside their tasks, each on a bounded share of the data."""

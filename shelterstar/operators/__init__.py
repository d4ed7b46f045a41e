"""Generic DataFrame operators used by the jobs: numbering, lookups, windows, checks, history."""

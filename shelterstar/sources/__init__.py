"""Readers and writers: stored tables, raw CSV export lines, the paged JSON feed, snapshots."""

"""Structured Streaming jobs: export ingest with exact deduplication, daily counts, weekly
counts with a watermark and late rows counted apart, and feed landing.

Every job keeps its progress in a checkpoint folder, so stopping and starting again resumes
where it stopped.  Jobs that maintain tables through ``foreachBatch`` write each micro-batch
into a partition named by its batch id (replacing it when a batch is replayed after a
failure), which makes replays idempotent.
"""

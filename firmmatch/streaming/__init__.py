"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an ``Output``, processes all available data and returns its
output table. If ``every`` is set, the job keeps running with that trigger interval.
Restarted on the same output, it resumes from its checkpoint without losing or duplicating rows.
Tables that a stream merges into have a ``read_`` function that is safe to call while it runs.

No job sets a watermark, so late rows are never dropped and duplicates are detected however late
they arrive. Where this requires state for every id, the state is stored on disk in RocksDB.
"""

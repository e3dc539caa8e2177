"""Structured Streaming jobs.

Each job reads inbox folders, and either processes the available data and stops or runs on a trigger interval.
No job sets a watermark, so late data is never dropped. Results are independent of batch boundaries
and restarts. Each `stream_*` function backfills its job from the stored tables and returns the result.
"""

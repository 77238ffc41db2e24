"""Structured Streaming jobs.

Each `StreamingJob` reads Parquet files as they arrive in a source folder. Each `stream_*` function
replays a stored table through one of these jobs, stopping and restarting it between deliveries.
"""

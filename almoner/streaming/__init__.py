"""Structured Streaming jobs that ingest Parquet files from a landing folder.

Each job starts a query and returns it. Checkpoints are stored with the output tables, so a
restarted job resumes where it stopped and writes every row exactly once.
"""

"""Structured Streaming jobs over the reading feed.

Each job reads the feed as a stream, keeps its progress and state in a
checkpoint folder, and writes its result with exactly-once semantics, so a
stopped job resumes with no row lost or counted twice.
"""

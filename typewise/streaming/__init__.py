"""Structured Streaming jobs that keep the post, count, timeline, feature and
prediction tables current as fetched records arrive."""

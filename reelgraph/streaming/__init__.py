"""Structured Streaming versions of the rating, feed and follower jobs."""

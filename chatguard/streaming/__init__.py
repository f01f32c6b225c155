"""Structured Streaming: the moderation job, running totals and the feed."""

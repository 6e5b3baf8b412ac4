"""Structured Streaming jobs over the review topic and review files.

Every job has its own checkpoint, so a restarted job continues exactly where it stopped. Sinks that must not
duplicate rows on a retried micro-batch write each batch under its batch id, replacing an earlier attempt.
"""

"""Readers and writers: stored tables, review files, topics, stores and the search index."""

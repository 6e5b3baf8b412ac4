"""Operators that prepare text for language-model training: filtering, deduplication, redaction, packing, sharding."""

"""Column expressions: text cleaning, tokenizing, JSON decoding and date parsing.

All of them are built from Spark's native functions so they stay inside whole-stage code generation; the only
Python here is the suffix stemmer, which runs as an Arrow-batched pandas UDF with a per-worker cache.
"""

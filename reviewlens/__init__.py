"""reviewlens: review-text analytics on Spark.

Reviews of local businesses arrive as JSON-lines files and as messages on a topic. This package reads them,
archives and deduplicates them, cleans, tokenizes and lemmatizes their text, scores sentiment with a lexicon,
a trained Spark ML model or a pluggable pretrained model, and builds profiles, trends and model comparisons.

Every operator is a plain function over ``Column`` or ``DataFrame`` so the same transform serves batch jobs
and Structured Streaming queries.

- ``reviewlens.functions``: column expressions (cleaning, tokenizing, JSON decoding, dates).
- ``reviewlens.operators``: DataFrame operators (records, dictionaries, sentiment, profiles, reports, models).
- ``reviewlens.sources``: readers and writers for tables, review files, topics, stores and the search index.
- ``reviewlens.streaming``: the streaming jobs (archive, enrich, publish, dedup, trends, running counts).
- ``reviewlens.plans``: the named jobs, each taking ``(spark, data_dir)`` and returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

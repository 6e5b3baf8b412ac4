"""DataFrame operators: records and messages, dictionaries, sentiment, text features, profiles, reports and
models. Each takes DataFrames (and parameters) and returns a lazy DataFrame."""

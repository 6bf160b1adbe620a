"""Predefined queries. Each takes ``(spark, location)`` and returns a DataFrame.

``location`` is either a directory with one ``<table>.parquet`` per table or a warehouse root. For a directory,
reports are computed directly from the raw JSON; for a warehouse, they read its published tables. Queries that
write never modify ``location``: they use it to initialize a scratch warehouse in the session's shared directory.
"""

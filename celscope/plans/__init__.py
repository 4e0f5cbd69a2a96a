"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that publish tables also take an ``output`` location, which defaults to a new one in the
shared work directory. Where a query can be expressed in SQL, ``sql/<name>.sql`` is its DuckDB equivalent.
"""

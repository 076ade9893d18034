"""tessera: analytics over page-view logs, page-count dumps, video crawls and movie ratings on Spark.

Sub-packages:

* ``sources``: decoding the message log, file formats, JDBC, user-defined source and sink.
* ``functions``: column expressions for text (tokens, blanks, scripts, sentences, title decoding).
* ``operators``: ranking, skew-safe ordered scans, size-checked and salted joins, keyed sampling.
* ``plans``: batch jobs per data set (notes, page counts, requests, videos, ratings, exchange).
* ``streaming``: Structured Streaming jobs (ingest, upserts, windows, dedup, state, joins).
* ``ml``: features and models with Spark ML.
"""

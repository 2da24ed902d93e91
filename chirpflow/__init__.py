"""chirpflow: social-media status analytics on Spark.

Collects statuses, filters them by language and tracked keyword, cleans their
text, scores sentiment against a lexicon table, flattens each to an enriched
record, publishes records as JSON messages to a file-backed topic and archives
topic messages into time-windowed, sharded text files.  Everything is written
with the DataFrame and Structured Streaming APIs, so the same code runs on a
laptop and on a large cluster.
"""

__version__ = "0.1.0"

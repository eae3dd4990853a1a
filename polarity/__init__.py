"""Sentiment analytics for short posts on Spark.

Cleans raw posts and their dates, profiles them, builds hashed TF-IDF and numeric
features, trains and evaluates class-weighted classifiers, and scores whole
tables or streams, all as DataFrame operators over built-in Spark SQL, MLlib and
Structured Streaming.
"""

__version__ = "0.1.0"

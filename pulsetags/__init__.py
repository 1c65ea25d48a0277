"""pulsetags: hashtag trends and topic sentiment over short social posts, on Spark.

The library answers two continuous questions about a feed of posts -- which
watched hashtags trend, and how fans feel about each team topic -- and the
batch, streaming, reporting and modelling jobs that grow around them.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on tables and on Structured Streaming
sources.
"""

__version__ = "0.1.0"

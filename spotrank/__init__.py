"""spotrank: location-scoped business recommendation and search on Apache Spark.

Every job is a function from DataFrames to DataFrames.  Operators live in
``spotrank.operators``; readers and writers in ``spotrank.sources``; column
expressions in ``spotrank.functions``; whole jobs over a folder of tables in
``spotrank.plans``; Structured Streaming jobs in ``spotrank.streaming``.
"""

__version__ = "0.1.0"

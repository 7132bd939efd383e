"""tally: batch and streaming analytics over movie, trip, video and sparse-matrix data on Spark.

Layout
------
functions/  column expressions shared by every job (trimming, entry lists, dates, exact integers)
sources/    table readers and the parsers of raw delimited text lines
sinks/      text and table writers with the overwrite rules of each job
operators/  general DataFrame -> DataFrame building blocks (counting, top-k, joins, sketches, graphs)
plans/      the jobs themselves: each takes (spark, tables_dir, ...) and returns a lazy DataFrame
streaming/  Structured Streaming versions of the jobs that keep a result current as rows arrive

Nothing here collects rows or changes session settings; every job is a lazy plan that Catalyst
optimizes and Spark executes when an action runs.
"""

__version__ = "0.1.0"

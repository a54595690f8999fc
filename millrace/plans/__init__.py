"""Job definitions, organized into one package per domain.

A ``start_*`` function starts a streaming job from a :class:`millrace.streaming.run.StreamRun`,
which specifies its input, output and state. Batch jobs take DataFrames and, if they write, an
output directory. A function taking ``(spark, data_dir)`` is a predefined query: it runs one job
with default settings on the tables in a data directory and returns the result. Writes go to a
scratch directory unless the query is given an ``output``. ``read_*`` functions only load input.
"""

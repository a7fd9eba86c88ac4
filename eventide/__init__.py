"""Click-stream and event-time analytics on Spark DataFrames and streams.

``sources`` read the stored tables, ``functions`` hold column expressions,
``operators`` are DataFrame-to-DataFrame building blocks, ``plans`` are the
jobs (``job(spark, folder) -> DataFrame``), ``streaming`` holds their
Structured Streaming forms and ``sinks`` deliver results.
"""

"""kestrel: shop-platform analytics on Spark DataFrames, Spark SQL and Structured Streaming.

Every job is a plain function from DataFrames to a DataFrame.  ``kestrel.plans`` binds the
jobs to the platform's raw tables; ``kestrel.streaming`` runs the jobs that consume their
input as a stream.
"""

__version__ = "0.1.0"

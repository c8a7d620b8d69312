"""tessellate: batch and streaming analytics for ratings, link graphs and sparse matrices on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's own DataFrame
operations, so Catalyst plans it, Tungsten runs it and it scales across a cluster. Jobs in
``tessellate.plans`` and ``tessellate.streaming`` read a folder of Parquet tables and run a
whole workload end to end.
"""

__version__ = "0.1.0"

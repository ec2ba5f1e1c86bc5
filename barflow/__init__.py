"""barflow: market time-series analytics as Spark DataFrame jobs.

Operators take and return DataFrames; ``barflow.plans`` wires them to stored
tables as runnable jobs of the form ``job(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"

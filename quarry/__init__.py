"""quarry: DataFrame operators and Spark jobs for five analytics workloads.

Service-request trends, public sentiment of social posts, clinical risk,
subscriber churn and payment fraud. Every operator takes and returns Spark
DataFrames (or Columns), so the work runs where the data is.
"""

__version__ = "0.1.0"

"""Jobs over the stored tables: each function takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet file per table. These are the entry points a
scheduler runs; the operators they compose live in quarry.operators.
"""

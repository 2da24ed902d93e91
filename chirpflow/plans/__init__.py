"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The data folder holds the project's tables as ``<name>.parquet``.
"""

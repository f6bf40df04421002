"""Ready-made jobs over the example tables.

Each job takes a SparkSession and the folder holding the tables (one Parquet file or
folder per table, named ``<table>.parquet``) and returns a DataFrame. Jobs that write
output put it in a new folder under the session's shared checkpoint folder.
"""

"""Complete jobs over a folder of input tables.

Every job takes a SparkSession and the folder that holds the Parquet tables,
reads what it needs, and returns a DataFrame. Jobs that write tables write
them under a fresh folder of the session's checkpoint root (or a folder the
caller passes) and return what they read back.
"""

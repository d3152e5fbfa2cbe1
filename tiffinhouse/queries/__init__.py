"""Warehouse jobs that take a SparkSession and a directory of extracts and return a DataFrame.

Jobs that write tables also accept `warehouse_dir`. If it is omitted, the job starts from a new,
empty warehouse in the shared checkpoint directory.
"""

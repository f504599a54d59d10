"""Ready-to-run jobs over a folder of the store's tables.

Each function takes a session and the folder holding the store's Parquet tables
(``<folder>/<table>.parquet``), runs one job end to end in a fresh warehouse under the
session's shared checkpoint folder, and returns its result as a DataFrame.
"""

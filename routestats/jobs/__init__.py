"""Ready-to-run jobs over a data folder.

Every job takes ``(spark, root)``, where ``root`` holds the input tables as
``<root>/<name>.parquet``, and returns a DataFrame. Jobs that write (loads,
exports, streams) work in a fresh folder under the session's checkpoint
directory and return what they read back from it.
"""

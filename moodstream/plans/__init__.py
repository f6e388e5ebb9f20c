"""Ready-made jobs over a folder of input tables.

Every function takes ``(spark, root, ...)`` where ``root`` is a folder holding the input
tables as ``<name>.parquet``; keyword parameters have the documented defaults.  Each
returns a lazy DataFrame.
"""

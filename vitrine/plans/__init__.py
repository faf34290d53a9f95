"""Jobs: each reads the stored tables under a root folder and returns a DataFrame.

A job is what a scheduler runs; it wires sources to operators. Every job takes
``(spark, root)`` where ``root`` holds ``<table>.parquet`` folders or files.
"""

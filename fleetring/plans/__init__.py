"""End-to-end jobs over a folder of fleet tables: one function per report or
pipeline, each taking ``(spark, folder)`` and returning a DataFrame."""

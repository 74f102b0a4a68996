"""Warehouse jobs, each a DataFrame plan over conformed extracts.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the landing
extracts as ``<table>.parquet``, and returns a lazy DataFrame.
"""

"""Preparation of training text: filtering, deduplication, decontamination,
redaction, language models, tokenising and search, as distributed Spark jobs.

Each module holds one operator.  Its function takes DataFrames and returns a
DataFrame; a second function that takes ``(spark, tables_dir)`` runs it over a
folder of tables with production parameters.
"""

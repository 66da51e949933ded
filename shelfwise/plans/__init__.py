"""Whole jobs: read the tables of a folder, run operators, write their outputs.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Tables a job
writes go to a fresh run folder (see ``shelfwise.sources.workspace``); the
returned DataFrame is read back from what was written, which also cuts the
lineage of long plans.
"""

"""Predefined queries: functions that take ``(spark, data_dir)`` and run one job on a directory of input tables.

Queries that write data use a new lake in the shared checkpoint directory and return the output read back from it.
"""

"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of input tables.

Queries that load or modify tables use a new warehouse under the session's checkpoint directory
and never modify their inputs. Each ``*_sql`` module is an independent DuckDB SQL reference
implementation of the corresponding Spark module, and the tests compare their results.
"""

"""Predefined queries over a folder of agency tables.

Each query takes a SparkSession and that folder, calls the library with the settings in ``agency``, and returns a
DataFrame. Queries that write output use a new folder under ``spark.checkpoint.dir``. Each module has a companion
``_sql`` module with an independent reference implementation in DuckDB SQL, and the tests compare their results.
"""

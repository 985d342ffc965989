"""Jobs and their individual steps, exposed as functions of a Spark session and a directory of table exports.

Use these to try a job on real data or to inspect one of its steps. A plan never modifies the input directory: all
writes go to a scratch warehouse. Each module has a matching ``*_sql.py`` that defines the expected results in DuckDB
SQL, independently of the Spark implementation.
"""

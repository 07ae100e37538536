"""End-to-end jobs, one module per business area.

Each job has a DataFrame-level core (inputs in, result out) and a runner
taking ``(spark, source_dir)`` that reads the named Parquet tables of a
folder.  ``*_SQL`` constants state in DuckDB SQL, over tables registered under
their names, what a job returns; the tests compare the two.
"""

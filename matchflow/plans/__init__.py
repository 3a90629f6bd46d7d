"""End-to-end jobs. Each takes a SparkSession and a directory of input tables, and returns its result as a DataFrame.

Jobs that write tables, checkpoints or models use a new working directory and return the output read back from it.
Where a result can be expressed in SQL, the ``<JOB>_SQL`` constant next to the job holds the equivalent DuckDB query;
tests compare the two.
"""

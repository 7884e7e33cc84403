"""Query entry points for every job, stream and report, each taking a SparkSession and a folder of input tables.

Jobs and streams run on a temporary copy of the input tables and return the rows they wrote, so the input folder
is never modified. The `*_sql` modules provide equivalent DuckDB SQL to validate the results independently.
"""

"""Built-in jobs that run on a snapshot of an employee table replication.

Every job takes a SparkSession and the snapshot directory, and returns a DataFrame. The snapshot is
read-only; anything a job writes goes to a new directory under `spark.checkpoint.dir`. See
`rowferry.jobs.snapshot` for the tables.

A `<JOB>_SQL` constant next to a job holds the equivalent DuckDB query. The tests compare their
results.
"""

"""tablewright: maintenance jobs for analytical Parquet tables on Apache Spark.

The package keeps a named, external, unpartitioned Parquet table current:
it stores and replaces tables, applies change sets (update, upsert, insert,
delete), removes id ranges, loads raw JSON-lines landing files, evolves the
schema and reports on the table and its inputs.  Every operation is a
DataFrame / Spark SQL plan so that Catalyst and adaptive execution choose the
physical strategy; Python only builds plans.

Layout
------
``functions``  column expressions (labels, change-row rules, type text)
``sources``    input readers, landing-line parsing, the stored-table layer
``operators``  DataFrame transforms: merges, change sets, range deletes,
               profiles, sketches
``plans``      named reports and jobs over a folder of input tables
``streaming``  Structured Streaming versions of the change and landing jobs
"""

__version__ = "0.1.0"

"""Retail marts on Apache Spark.

A library of lazy ``DataFrame -> DataFrame`` operators and a handful of jobs
that land a bicycle retailer's raw sales, customer, product, territory and
return files (bronze), clean and conform them (silver), aggregate them into
reporting marts (gold), gate the marts with data-quality checks and serve
report queries from them.

Subpackages:

* ``sources``   - fixed source schemas, file scans, audit columns, table store
  and the seven ingest jobs.
* ``functions`` - column-level helpers (date parsing, masking, ratios, ...).
* ``operators`` - relational building blocks, silver conformers, gold marts,
  reports, scalable ranking and quality checks.
* ``streaming`` - incremental file ingestion with Structured Streaming.
* ``plans``     - end-to-end job and the named queries over a folder of tables.
* ``session``   - the session settings the jobs are designed for.
"""

__version__ = "0.1.0"

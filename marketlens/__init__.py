"""marketlens: marketplace analytics as Spark DataFrame jobs.

The package turns the raw tables of an online marketplace (orders, items, payments, reviews,
customers, sellers, products, categories, geolocation) and a database server's statement and
session logs into reports, rankings, stored summaries, data-quality findings and table
layouts.  Every job is a Spark DataFrame plan: the heavy work runs on executors, only small,
bounded results (bucket boundaries, counts per bucket) ever reach the driver.

Modules:

* ``sources``    reading and writing tables: declared schemas, CSV, snapshots, the loader.
* ``functions``  column expressions shared by the jobs (exact rounding, months, sizes).
* ``operators``  reusable DataFrame operators: cleaning, distributed ranking, quality
                 checks, table layout, blocking-chain search.
* ``plans``      the reports and analyses themselves.
* ``streaming``  Structured Streaming versions of ingest and log monitoring.
* ``jobs``       one entry point per job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

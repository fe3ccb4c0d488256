"""ridemart: bike-share star-schema analytics on Apache Spark.

The package turns a city operator's raw rider, payment, station and trip
feeds into dimension and fact tables and answers ride-time and spend
questions over them.  Every job is a lazy Spark DataFrame built from
Spark's own DataFrame/SQL functions, so the same code runs on a laptop
or on a large cluster.

Layout:

* ``sources``   - declared schemas, table loaders, CSV and landed-file readers
* ``functions`` - column expressions (time parsing, ages, distances)
* ``operators`` - reusable DataFrame operators (lookups, dedupe, graphs...)
* ``plans``     - the dimension, fact and report jobs as DataFrame plans
* ``streaming`` - Structured Streaming versions of the incremental jobs
* ``jobs``      - one entry point per job taking ``(spark, base_dir)``
"""

__version__ = "0.1.0"

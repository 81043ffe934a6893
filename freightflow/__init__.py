"""freightflow: rail-freight waybill analytics on Apache Spark.

The package turns raw waybill exports and station reference lists into
rankings, city reports, city-to-city lanes, pooled corridors and city
clusters.  Every operator is a DataFrame-to-DataFrame transformation, so
Catalyst plans the work and the same code runs on a laptop or a cluster.

Layout:

* ``sources``   - readers for the export layouts and the CSV sink.
* ``functions`` - column expressions: measure parsing, station keys,
  great-circle distance, feature-vector arithmetic.
* ``operators`` - table-level transformations (joins, aggregates, ranks).
* ``plans``     - end-to-end jobs, one function per report, each taking a
  session and the folder that holds the input tables.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"

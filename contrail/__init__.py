"""contrail: Spark-native regression of flight arrival delays.

The package is organised by role:

* ``sources``    typed scans and validation of delivered CSV flight data;
* ``functions``  column expressions (clock and calendar parsing, cyclical
                 encodings, strict numeric parsing, keyed hashing);
* ``operators``  DataFrame -> DataFrame steps (cleaning, time features,
                 splits, target encodings, regression metrics);
* ``ml``         ``pyspark.ml`` stages that learn from the training split;
* ``plans``      whole jobs over named tables (model input, training,
                 scoring, reports, monitoring, batch ingest);
* ``streaming``  Structured Streaming versions of ingest, scoring and
                 monitoring.
"""

__all__ = ["functions", "operators", "sources", "ml", "plans", "streaming"]

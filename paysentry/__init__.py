"""paysentry: find, explain, validate and report unusual card payments with Spark.

The library is a set of DataFrame -> DataFrame operators plus an isolation-forest
estimator, grouped as:

* ``sources``   - explicit-schema readers, CSV round trips, the synthetic generator
* ``functions`` - column expressions: features, explanations, exact money and quantiles
* ``operators`` - de-duplication, forest fit and scoring, checks, reports, evaluation
* ``plans``     - jobs over a folder of tables: (spark, data_dir) -> DataFrame
* ``streaming`` - Structured Streaming versions of scoring, de-duplication and counts
"""

__version__ = "0.1.0"

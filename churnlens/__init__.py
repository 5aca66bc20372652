"""churnlens: customer-churn analytics as Spark DataFrame jobs.

The package turns a retailer's customer and purchase tables into labelled
point-in-time features, trains and calibrates churn classifiers with Spark ML,
evaluates them with exact ranking metrics, scores tables and request streams
against a learned top-risk threshold, and monitors served models for drift
and decay.

Layout:

* ``sources``   -- explicit schemas, table readers and idempotent sinks.
* ``functions`` -- column expressions (level form, JSON request parsing, dates).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs over a data folder, one per published query.
* ``streaming`` -- Structured Streaming versions of ingestion, scoring and
  service metrics.
"""

__version__ = "0.1.0"

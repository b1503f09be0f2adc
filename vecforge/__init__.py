"""vecforge: add text embeddings to large tables with Spark.

The package reads a source table (Parquet, a Spark catalog table or JDBC),
cleans the text columns to embed, computes one fixed-length vector per
column with a pluggable encoder, and loads the rows with their vectors into
a fresh destination table. Rows the destination refuses are written to a
JSON dead-letter folder instead of failing the job.

Subpackages:

* ``functions``  - Column expressions: absent-text rules, vector literals,
  JSON normalisation, and the encoders.
* ``operators``  - ``DataFrame -> DataFrame`` steps: embedding, destination
  rules, version handling, profiles, similarity search.
* ``sources``    - table readers (Parquet, catalog, partitioned JDBC).
* ``sinks``      - destination tables, batched writes and dead letters.
* ``plans``      - end-to-end jobs built from the steps above.
* ``streaming``  - Structured Streaming variants of the load.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Send this package's Python code to executors inside each task.

    UDFs defined here are serialised by value, so Python workers do not
    need the package installed or on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()

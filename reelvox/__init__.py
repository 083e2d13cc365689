"""reelvox: movie-rating and hotel-review analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- fixed table schemas, parquet loading and delimited text readers/writers
* ``functions`` -- column expressions (rating parsing, text cleaning, age groups, formatting)
* ``operators`` -- reusable table operations (dimension resolution, aggregates, top-k, anti-joins)
* ``plans``     -- the analyses themselves, each a function from DataFrames to a DataFrame
* ``streaming`` -- Structured Streaming versions of the incremental jobs
* ``jobs``      -- one entry point per analysis taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

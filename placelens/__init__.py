"""Place-review analytics on Spark.

The package turns landed place-details responses, review topics and a review
lake into typed review records, sentiment scores, search documents and
per-place summaries, using DataFrame operations throughout.

Layout:

* ``sources``   -- readers and writers for tables, topic dumps and snapshots.
* ``functions`` -- Column expressions (text, places, JSON wire format, time, sentiment).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- one job per named query, taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over the review topics.
"""

__version__ = "0.1.0"
